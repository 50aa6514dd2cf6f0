-- Per applicant: statistics of the per-credit monthly-balance statistics.
WITH per_credit AS (
SELECT SK_ID_BUREAU,
  avg(MONTHS_BALANCE) AS BUREAU_BALANCE_MONTHS_BALANCE_MEAN,
  coalesce(sum(MONTHS_BALANCE), 0) AS BUREAU_BALANCE_MONTHS_BALANCE_SUM,
  max(MONTHS_BALANCE) AS BUREAU_BALANCE_MONTHS_BALANCE_MAX,
  min(MONTHS_BALANCE) AS BUREAU_BALANCE_MONTHS_BALANCE_MIN,
  count(MONTHS_BALANCE) AS BUREAU_BALANCE_MONTHS_BALANCE_COUNT
FROM bureau_balance
WHERE SK_ID_BUREAU IS NOT NULL
GROUP BY SK_ID_BUREAU
),
linked AS (SELECT c.SK_ID_CURR, p.* EXCLUDE (SK_ID_BUREAU) FROM bureau_credits c LEFT JOIN per_credit p ON p.SK_ID_BUREAU = c.SK_ID_BUREAU)
SELECT SK_ID_CURR,
  avg(BUREAU_BALANCE_MONTHS_BALANCE_MEAN) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_MEAN_MEAN,
  coalesce(sum(BUREAU_BALANCE_MONTHS_BALANCE_MEAN), 0) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_MEAN_SUM,
  max(BUREAU_BALANCE_MONTHS_BALANCE_MEAN) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_MEAN_MAX,
  min(BUREAU_BALANCE_MONTHS_BALANCE_MEAN) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_MEAN_MIN,
  count(BUREAU_BALANCE_MONTHS_BALANCE_MEAN) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_MEAN_COUNT,
  avg(BUREAU_BALANCE_MONTHS_BALANCE_SUM) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_SUM_MEAN,
  coalesce(sum(BUREAU_BALANCE_MONTHS_BALANCE_SUM), 0) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_SUM_SUM,
  max(BUREAU_BALANCE_MONTHS_BALANCE_SUM) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_SUM_MAX,
  min(BUREAU_BALANCE_MONTHS_BALANCE_SUM) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_SUM_MIN,
  count(BUREAU_BALANCE_MONTHS_BALANCE_SUM) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_SUM_COUNT,
  avg(BUREAU_BALANCE_MONTHS_BALANCE_MAX) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_MAX_MEAN,
  coalesce(sum(BUREAU_BALANCE_MONTHS_BALANCE_MAX), 0) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_MAX_SUM,
  max(BUREAU_BALANCE_MONTHS_BALANCE_MAX) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_MAX_MAX,
  min(BUREAU_BALANCE_MONTHS_BALANCE_MAX) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_MAX_MIN,
  count(BUREAU_BALANCE_MONTHS_BALANCE_MAX) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_MAX_COUNT,
  avg(BUREAU_BALANCE_MONTHS_BALANCE_MIN) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_MIN_MEAN,
  coalesce(sum(BUREAU_BALANCE_MONTHS_BALANCE_MIN), 0) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_MIN_SUM,
  max(BUREAU_BALANCE_MONTHS_BALANCE_MIN) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_MIN_MAX,
  min(BUREAU_BALANCE_MONTHS_BALANCE_MIN) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_MIN_MIN,
  count(BUREAU_BALANCE_MONTHS_BALANCE_MIN) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_MIN_COUNT,
  avg(BUREAU_BALANCE_MONTHS_BALANCE_COUNT) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_COUNT_MEAN,
  coalesce(sum(BUREAU_BALANCE_MONTHS_BALANCE_COUNT), 0) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_COUNT_SUM,
  max(BUREAU_BALANCE_MONTHS_BALANCE_COUNT) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_COUNT_MAX,
  min(BUREAU_BALANCE_MONTHS_BALANCE_COUNT) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_COUNT_MIN,
  count(BUREAU_BALANCE_MONTHS_BALANCE_COUNT) AS BUREAU_BUREAU_BALANCE_MONTHS_BALANCE_COUNT_COUNT
FROM linked
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
