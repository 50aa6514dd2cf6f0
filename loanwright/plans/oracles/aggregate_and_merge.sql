-- Raw training applications with their bureau-credit features.
WITH b AS (
SELECT SK_ID_CURR,
  avg(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MEAN,
  coalesce(sum(DAYS_CREDIT), 0) AS BUREAU_DAYS_CREDIT_SUM,
  max(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MAX,
  min(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MIN,
  count(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_COUNT,
  avg(CREDIT_DAY_OVERDUE) AS BUREAU_CREDIT_DAY_OVERDUE_MEAN,
  coalesce(sum(CREDIT_DAY_OVERDUE), 0) AS BUREAU_CREDIT_DAY_OVERDUE_SUM,
  max(CREDIT_DAY_OVERDUE) AS BUREAU_CREDIT_DAY_OVERDUE_MAX,
  min(CREDIT_DAY_OVERDUE) AS BUREAU_CREDIT_DAY_OVERDUE_MIN,
  count(CREDIT_DAY_OVERDUE) AS BUREAU_CREDIT_DAY_OVERDUE_COUNT,
  avg(DAYS_CREDIT_ENDDATE) AS BUREAU_DAYS_CREDIT_ENDDATE_MEAN,
  coalesce(sum(DAYS_CREDIT_ENDDATE), 0) AS BUREAU_DAYS_CREDIT_ENDDATE_SUM,
  max(DAYS_CREDIT_ENDDATE) AS BUREAU_DAYS_CREDIT_ENDDATE_MAX,
  min(DAYS_CREDIT_ENDDATE) AS BUREAU_DAYS_CREDIT_ENDDATE_MIN,
  count(DAYS_CREDIT_ENDDATE) AS BUREAU_DAYS_CREDIT_ENDDATE_COUNT,
  avg(DAYS_ENDDATE_FACT) AS BUREAU_DAYS_ENDDATE_FACT_MEAN,
  coalesce(sum(DAYS_ENDDATE_FACT), 0) AS BUREAU_DAYS_ENDDATE_FACT_SUM,
  max(DAYS_ENDDATE_FACT) AS BUREAU_DAYS_ENDDATE_FACT_MAX,
  min(DAYS_ENDDATE_FACT) AS BUREAU_DAYS_ENDDATE_FACT_MIN,
  count(DAYS_ENDDATE_FACT) AS BUREAU_DAYS_ENDDATE_FACT_COUNT,
  avg(AMT_CREDIT_MAX_OVERDUE) AS BUREAU_AMT_CREDIT_MAX_OVERDUE_MEAN,
  coalesce(sum(AMT_CREDIT_MAX_OVERDUE), 0) AS BUREAU_AMT_CREDIT_MAX_OVERDUE_SUM,
  max(AMT_CREDIT_MAX_OVERDUE) AS BUREAU_AMT_CREDIT_MAX_OVERDUE_MAX,
  min(AMT_CREDIT_MAX_OVERDUE) AS BUREAU_AMT_CREDIT_MAX_OVERDUE_MIN,
  count(AMT_CREDIT_MAX_OVERDUE) AS BUREAU_AMT_CREDIT_MAX_OVERDUE_COUNT,
  avg(CNT_CREDIT_PROLONG) AS BUREAU_CNT_CREDIT_PROLONG_MEAN,
  coalesce(sum(CNT_CREDIT_PROLONG), 0) AS BUREAU_CNT_CREDIT_PROLONG_SUM,
  max(CNT_CREDIT_PROLONG) AS BUREAU_CNT_CREDIT_PROLONG_MAX,
  min(CNT_CREDIT_PROLONG) AS BUREAU_CNT_CREDIT_PROLONG_MIN,
  count(CNT_CREDIT_PROLONG) AS BUREAU_CNT_CREDIT_PROLONG_COUNT,
  avg(AMT_CREDIT_SUM) AS BUREAU_AMT_CREDIT_SUM_MEAN,
  coalesce(sum(AMT_CREDIT_SUM), 0) AS BUREAU_AMT_CREDIT_SUM_SUM,
  max(AMT_CREDIT_SUM) AS BUREAU_AMT_CREDIT_SUM_MAX,
  min(AMT_CREDIT_SUM) AS BUREAU_AMT_CREDIT_SUM_MIN,
  count(AMT_CREDIT_SUM) AS BUREAU_AMT_CREDIT_SUM_COUNT,
  avg(AMT_CREDIT_SUM_DEBT) AS BUREAU_AMT_CREDIT_SUM_DEBT_MEAN,
  coalesce(sum(AMT_CREDIT_SUM_DEBT), 0) AS BUREAU_AMT_CREDIT_SUM_DEBT_SUM,
  max(AMT_CREDIT_SUM_DEBT) AS BUREAU_AMT_CREDIT_SUM_DEBT_MAX,
  min(AMT_CREDIT_SUM_DEBT) AS BUREAU_AMT_CREDIT_SUM_DEBT_MIN,
  count(AMT_CREDIT_SUM_DEBT) AS BUREAU_AMT_CREDIT_SUM_DEBT_COUNT,
  avg(AMT_CREDIT_SUM_LIMIT) AS BUREAU_AMT_CREDIT_SUM_LIMIT_MEAN,
  coalesce(sum(AMT_CREDIT_SUM_LIMIT), 0) AS BUREAU_AMT_CREDIT_SUM_LIMIT_SUM,
  max(AMT_CREDIT_SUM_LIMIT) AS BUREAU_AMT_CREDIT_SUM_LIMIT_MAX,
  min(AMT_CREDIT_SUM_LIMIT) AS BUREAU_AMT_CREDIT_SUM_LIMIT_MIN,
  count(AMT_CREDIT_SUM_LIMIT) AS BUREAU_AMT_CREDIT_SUM_LIMIT_COUNT,
  avg(AMT_CREDIT_SUM_OVERDUE) AS BUREAU_AMT_CREDIT_SUM_OVERDUE_MEAN,
  coalesce(sum(AMT_CREDIT_SUM_OVERDUE), 0) AS BUREAU_AMT_CREDIT_SUM_OVERDUE_SUM,
  max(AMT_CREDIT_SUM_OVERDUE) AS BUREAU_AMT_CREDIT_SUM_OVERDUE_MAX,
  min(AMT_CREDIT_SUM_OVERDUE) AS BUREAU_AMT_CREDIT_SUM_OVERDUE_MIN,
  count(AMT_CREDIT_SUM_OVERDUE) AS BUREAU_AMT_CREDIT_SUM_OVERDUE_COUNT,
  avg(DAYS_CREDIT_UPDATE) AS BUREAU_DAYS_CREDIT_UPDATE_MEAN,
  coalesce(sum(DAYS_CREDIT_UPDATE), 0) AS BUREAU_DAYS_CREDIT_UPDATE_SUM,
  max(DAYS_CREDIT_UPDATE) AS BUREAU_DAYS_CREDIT_UPDATE_MAX,
  min(DAYS_CREDIT_UPDATE) AS BUREAU_DAYS_CREDIT_UPDATE_MIN,
  count(DAYS_CREDIT_UPDATE) AS BUREAU_DAYS_CREDIT_UPDATE_COUNT,
  avg(AMT_ANNUITY) AS BUREAU_AMT_ANNUITY_MEAN,
  coalesce(sum(AMT_ANNUITY), 0) AS BUREAU_AMT_ANNUITY_SUM,
  max(AMT_ANNUITY) AS BUREAU_AMT_ANNUITY_MAX,
  min(AMT_ANNUITY) AS BUREAU_AMT_ANNUITY_MIN,
  count(AMT_ANNUITY) AS BUREAU_AMT_ANNUITY_COUNT
FROM bureau_credits
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
)
SELECT t.*, b.* EXCLUDE (SK_ID_CURR) FROM application_train t LEFT JOIN b ON b.SK_ID_CURR = t.SK_ID_CURR
