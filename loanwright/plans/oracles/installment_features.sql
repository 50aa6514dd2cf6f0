-- Per applicant: mean, sum (0 when empty), max, min and count of each payment measure.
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
