-- Cleaned training applications joined to the bureau, earlier-application and payment features.
WITH base AS (SELECT * REPLACE (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED) FROM application_train),
b AS (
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
),
p AS (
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
),
i AS (
SELECT SK_ID_CURR,
  avg(NUM_INSTALMENT_VERSION) AS INSTALLMENTS_NUM_INSTALMENT_VERSION_MEAN,
  coalesce(sum(NUM_INSTALMENT_VERSION), 0) AS INSTALLMENTS_NUM_INSTALMENT_VERSION_SUM,
  max(NUM_INSTALMENT_VERSION) AS INSTALLMENTS_NUM_INSTALMENT_VERSION_MAX,
  min(NUM_INSTALMENT_VERSION) AS INSTALLMENTS_NUM_INSTALMENT_VERSION_MIN,
  count(NUM_INSTALMENT_VERSION) AS INSTALLMENTS_NUM_INSTALMENT_VERSION_COUNT,
  avg(NUM_INSTALMENT_NUMBER) AS INSTALLMENTS_NUM_INSTALMENT_NUMBER_MEAN,
  coalesce(sum(NUM_INSTALMENT_NUMBER), 0) AS INSTALLMENTS_NUM_INSTALMENT_NUMBER_SUM,
  max(NUM_INSTALMENT_NUMBER) AS INSTALLMENTS_NUM_INSTALMENT_NUMBER_MAX,
  min(NUM_INSTALMENT_NUMBER) AS INSTALLMENTS_NUM_INSTALMENT_NUMBER_MIN,
  count(NUM_INSTALMENT_NUMBER) AS INSTALLMENTS_NUM_INSTALMENT_NUMBER_COUNT,
  avg(DAYS_INSTALMENT) AS INSTALLMENTS_DAYS_INSTALMENT_MEAN,
  coalesce(sum(DAYS_INSTALMENT), 0) AS INSTALLMENTS_DAYS_INSTALMENT_SUM,
  max(DAYS_INSTALMENT) AS INSTALLMENTS_DAYS_INSTALMENT_MAX,
  min(DAYS_INSTALMENT) AS INSTALLMENTS_DAYS_INSTALMENT_MIN,
  count(DAYS_INSTALMENT) AS INSTALLMENTS_DAYS_INSTALMENT_COUNT,
  avg(DAYS_ENTRY_PAYMENT) AS INSTALLMENTS_DAYS_ENTRY_PAYMENT_MEAN,
  coalesce(sum(DAYS_ENTRY_PAYMENT), 0) AS INSTALLMENTS_DAYS_ENTRY_PAYMENT_SUM,
  max(DAYS_ENTRY_PAYMENT) AS INSTALLMENTS_DAYS_ENTRY_PAYMENT_MAX,
  min(DAYS_ENTRY_PAYMENT) AS INSTALLMENTS_DAYS_ENTRY_PAYMENT_MIN,
  count(DAYS_ENTRY_PAYMENT) AS INSTALLMENTS_DAYS_ENTRY_PAYMENT_COUNT,
  avg(AMT_INSTALMENT) AS INSTALLMENTS_AMT_INSTALMENT_MEAN,
  coalesce(sum(AMT_INSTALMENT), 0) AS INSTALLMENTS_AMT_INSTALMENT_SUM,
  max(AMT_INSTALMENT) AS INSTALLMENTS_AMT_INSTALMENT_MAX,
  min(AMT_INSTALMENT) AS INSTALLMENTS_AMT_INSTALMENT_MIN,
  count(AMT_INSTALMENT) AS INSTALLMENTS_AMT_INSTALMENT_COUNT,
  avg(AMT_PAYMENT) AS INSTALLMENTS_AMT_PAYMENT_MEAN,
  coalesce(sum(AMT_PAYMENT), 0) AS INSTALLMENTS_AMT_PAYMENT_SUM,
  max(AMT_PAYMENT) AS INSTALLMENTS_AMT_PAYMENT_MAX,
  min(AMT_PAYMENT) AS INSTALLMENTS_AMT_PAYMENT_MIN,
  count(AMT_PAYMENT) AS INSTALLMENTS_AMT_PAYMENT_COUNT
FROM installments_payments
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
)
SELECT base.*, b.* EXCLUDE (SK_ID_CURR), p.* EXCLUDE (SK_ID_CURR), i.* EXCLUDE (SK_ID_CURR)
FROM base LEFT JOIN b ON b.SK_ID_CURR = base.SK_ID_CURR LEFT JOIN p ON p.SK_ID_CURR = base.SK_ID_CURR LEFT JOIN i ON i.SK_ID_CURR = base.SK_ID_CURR
