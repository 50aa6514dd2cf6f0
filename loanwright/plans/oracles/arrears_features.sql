WITH payments AS (
    SELECT DISTINCT * FROM installments_payments
    WHERE SK_ID_CURR IS NOT NULL AND AMT_INSTALMENT > 0 AND NOT isnan(AMT_INSTALMENT) AND DAYS_INSTALMENT <= 0
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT) AS i,
        DAYS_ENTRY_PAYMENT <= 0 AND AMT_PAYMENT IS NOT NULL AND NOT isnan(AMT_PAYMENT) AS counts
    FROM payments
), instalments AS (
    SELECT i, any_value(SK_ID_CURR) AS SK_ID_CURR, any_value(AMT_INSTALMENT) AS owed, any_value(DAYS_INSTALMENT) AS due,
        coalesce(sum(AMT_PAYMENT) FILTER (counts), 0) AS paid
    FROM numbered GROUP BY i
), settled AS (
    SELECT a.i, min(a.DAYS_ENTRY_PAYMENT) AS day
    FROM numbered a
    WHERE a.counts AND a.AMT_INSTALMENT - 0.005 <= (
        SELECT sum(b.AMT_PAYMENT) FROM numbered b WHERE b.i = a.i AND b.counts AND b.DAYS_ENTRY_PAYMENT <= a.DAYS_ENTRY_PAYMENT
    )
    GROUP BY a.i
)
SELECT SK_ID_CURR,
    count(*) AS INSTALLMENTS_DUE_COUNT,
    count(*) FILTER (day IS NULL) AS INSTALLMENTS_UNPAID_COUNT,
    coalesce(sum(owed - paid) FILTER (day IS NULL), 0) AS INSTALLMENTS_UNPAID_SUM,
    max(greatest(coalesce(day, 0) - due, 0)) AS INSTALLMENTS_DELAY_MAX
FROM instalments LEFT JOIN settled USING (i)
GROUP BY SK_ID_CURR
