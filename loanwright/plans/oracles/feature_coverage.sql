-- Per child table: base rows with and without children, and child keys without a base row.
WITH base AS (SELECT SK_ID_CURR FROM application_train),
kids AS (
  SELECT 'bureau_credits' AS "table", SK_ID_CURR FROM bureau_credits WHERE SK_ID_CURR IS NOT NULL
  UNION ALL SELECT 'prev_applications', SK_ID_CURR FROM prev_applications WHERE SK_ID_CURR IS NOT NULL
  UNION ALL SELECT 'installments_payments', SK_ID_CURR FROM installments_payments WHERE SK_ID_CURR IS NOT NULL),
k AS (SELECT DISTINCT "table", SK_ID_CURR FROM kids),
t AS (SELECT DISTINCT "table" FROM k)
SELECT t."table",
  (SELECT count(*) FROM base) AS base_rows,
  (SELECT count(*) FROM base b WHERE b.SK_ID_CURR IN (SELECT SK_ID_CURR FROM k WHERE k."table" = t."table")) AS matched_rows,
  (SELECT count(*) FROM base) - (SELECT count(*) FROM base b WHERE b.SK_ID_CURR IN (SELECT SK_ID_CURR FROM k WHERE k."table" = t."table")) AS childless_rows,
  (SELECT count(*) FROM k WHERE k."table" = t."table" AND k.SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM base)) AS orphan_keys
FROM t
