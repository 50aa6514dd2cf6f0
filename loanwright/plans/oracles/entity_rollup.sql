-- Per credit: the five statistics of the monthly balance index.
SELECT SK_ID_BUREAU,
  avg(MONTHS_BALANCE) AS BUREAU_BALANCE_MONTHS_BALANCE_MEAN,
  coalesce(sum(MONTHS_BALANCE), 0) AS BUREAU_BALANCE_MONTHS_BALANCE_SUM,
  max(MONTHS_BALANCE) AS BUREAU_BALANCE_MONTHS_BALANCE_MAX,
  min(MONTHS_BALANCE) AS BUREAU_BALANCE_MONTHS_BALANCE_MIN,
  count(MONTHS_BALANCE) AS BUREAU_BALANCE_MONTHS_BALANCE_COUNT
FROM bureau_balance
WHERE SK_ID_BUREAU IS NOT NULL
GROUP BY SK_ID_BUREAU
