-- Applicants to score with their earlier-application features; every applicant kept once.
WITH p AS (
SELECT SK_ID_CURR,
  avg(AMT_ANNUITY) AS PREV_APP_AMT_ANNUITY_MEAN,
  coalesce(sum(AMT_ANNUITY), 0) AS PREV_APP_AMT_ANNUITY_SUM,
  max(AMT_ANNUITY) AS PREV_APP_AMT_ANNUITY_MAX,
  min(AMT_ANNUITY) AS PREV_APP_AMT_ANNUITY_MIN,
  count(AMT_ANNUITY) AS PREV_APP_AMT_ANNUITY_COUNT,
  avg(AMT_APPLICATION) AS PREV_APP_AMT_APPLICATION_MEAN,
  coalesce(sum(AMT_APPLICATION), 0) AS PREV_APP_AMT_APPLICATION_SUM,
  max(AMT_APPLICATION) AS PREV_APP_AMT_APPLICATION_MAX,
  min(AMT_APPLICATION) AS PREV_APP_AMT_APPLICATION_MIN,
  count(AMT_APPLICATION) AS PREV_APP_AMT_APPLICATION_COUNT,
  avg(AMT_CREDIT) AS PREV_APP_AMT_CREDIT_MEAN,
  coalesce(sum(AMT_CREDIT), 0) AS PREV_APP_AMT_CREDIT_SUM,
  max(AMT_CREDIT) AS PREV_APP_AMT_CREDIT_MAX,
  min(AMT_CREDIT) AS PREV_APP_AMT_CREDIT_MIN,
  count(AMT_CREDIT) AS PREV_APP_AMT_CREDIT_COUNT,
  avg(AMT_DOWN_PAYMENT) AS PREV_APP_AMT_DOWN_PAYMENT_MEAN,
  coalesce(sum(AMT_DOWN_PAYMENT), 0) AS PREV_APP_AMT_DOWN_PAYMENT_SUM,
  max(AMT_DOWN_PAYMENT) AS PREV_APP_AMT_DOWN_PAYMENT_MAX,
  min(AMT_DOWN_PAYMENT) AS PREV_APP_AMT_DOWN_PAYMENT_MIN,
  count(AMT_DOWN_PAYMENT) AS PREV_APP_AMT_DOWN_PAYMENT_COUNT,
  avg(HOUR_APPR_PROCESS_START) AS PREV_APP_HOUR_APPR_PROCESS_START_MEAN,
  coalesce(sum(HOUR_APPR_PROCESS_START), 0) AS PREV_APP_HOUR_APPR_PROCESS_START_SUM,
  max(HOUR_APPR_PROCESS_START) AS PREV_APP_HOUR_APPR_PROCESS_START_MAX,
  min(HOUR_APPR_PROCESS_START) AS PREV_APP_HOUR_APPR_PROCESS_START_MIN,
  count(HOUR_APPR_PROCESS_START) AS PREV_APP_HOUR_APPR_PROCESS_START_COUNT,
  avg(DAYS_DECISION) AS PREV_APP_DAYS_DECISION_MEAN,
  coalesce(sum(DAYS_DECISION), 0) AS PREV_APP_DAYS_DECISION_SUM,
  max(DAYS_DECISION) AS PREV_APP_DAYS_DECISION_MAX,
  min(DAYS_DECISION) AS PREV_APP_DAYS_DECISION_MIN,
  count(DAYS_DECISION) AS PREV_APP_DAYS_DECISION_COUNT,
  avg(CNT_PAYMENT) AS PREV_APP_CNT_PAYMENT_MEAN,
  coalesce(sum(CNT_PAYMENT), 0) AS PREV_APP_CNT_PAYMENT_SUM,
  max(CNT_PAYMENT) AS PREV_APP_CNT_PAYMENT_MAX,
  min(CNT_PAYMENT) AS PREV_APP_CNT_PAYMENT_MIN,
  count(CNT_PAYMENT) AS PREV_APP_CNT_PAYMENT_COUNT,
  avg(DAYS_FIRST_DUE) AS PREV_APP_DAYS_FIRST_DUE_MEAN,
  coalesce(sum(DAYS_FIRST_DUE), 0) AS PREV_APP_DAYS_FIRST_DUE_SUM,
  max(DAYS_FIRST_DUE) AS PREV_APP_DAYS_FIRST_DUE_MAX,
  min(DAYS_FIRST_DUE) AS PREV_APP_DAYS_FIRST_DUE_MIN,
  count(DAYS_FIRST_DUE) AS PREV_APP_DAYS_FIRST_DUE_COUNT,
  avg(DAYS_LAST_DUE) AS PREV_APP_DAYS_LAST_DUE_MEAN,
  coalesce(sum(DAYS_LAST_DUE), 0) AS PREV_APP_DAYS_LAST_DUE_SUM,
  max(DAYS_LAST_DUE) AS PREV_APP_DAYS_LAST_DUE_MAX,
  min(DAYS_LAST_DUE) AS PREV_APP_DAYS_LAST_DUE_MIN,
  count(DAYS_LAST_DUE) AS PREV_APP_DAYS_LAST_DUE_COUNT,
  avg(DAYS_TERMINATION) AS PREV_APP_DAYS_TERMINATION_MEAN,
  coalesce(sum(DAYS_TERMINATION), 0) AS PREV_APP_DAYS_TERMINATION_SUM,
  max(DAYS_TERMINATION) AS PREV_APP_DAYS_TERMINATION_MAX,
  min(DAYS_TERMINATION) AS PREV_APP_DAYS_TERMINATION_MIN,
  count(DAYS_TERMINATION) AS PREV_APP_DAYS_TERMINATION_COUNT,
  avg(NFLAG_INSURED_ON_APPROVAL) AS PREV_APP_NFLAG_INSURED_ON_APPROVAL_MEAN,
  coalesce(sum(NFLAG_INSURED_ON_APPROVAL), 0) AS PREV_APP_NFLAG_INSURED_ON_APPROVAL_SUM,
  max(NFLAG_INSURED_ON_APPROVAL) AS PREV_APP_NFLAG_INSURED_ON_APPROVAL_MAX,
  min(NFLAG_INSURED_ON_APPROVAL) AS PREV_APP_NFLAG_INSURED_ON_APPROVAL_MIN,
  count(NFLAG_INSURED_ON_APPROVAL) AS PREV_APP_NFLAG_INSURED_ON_APPROVAL_COUNT
FROM prev_applications
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
)
SELECT t.*, p.* EXCLUDE (SK_ID_CURR) FROM application_test t LEFT JOIN p ON p.SK_ID_CURR = t.SK_ID_CURR
