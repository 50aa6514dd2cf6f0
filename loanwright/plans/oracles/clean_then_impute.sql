-- Sentinel set to NULL, then employment days filled with the exact median of the rest.
WITH c AS (SELECT * REPLACE (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED) FROM application_train),
m AS (SELECT median(CAST(DAYS_EMPLOYED AS DOUBLE)) AS v FROM c)
SELECT c.* REPLACE (coalesce(CAST(c.DAYS_EMPLOYED AS DOUBLE), m.v) AS DAYS_EMPLOYED) FROM c, m
