-- Per applicant: bureau credits by state.
SELECT SK_ID_CURR,
  count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS BUREAU_ACTIVE_COUNT,
  count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS BUREAU_CLOSED_COUNT,
  count(*) FILTER (WHERE CREDIT_ACTIVE = 'Sold') AS BUREAU_SOLD_COUNT,
  count(*) FILTER (WHERE CREDIT_ACTIVE = 'Bad debt') AS BUREAU_BAD_DEBT_COUNT
FROM bureau_credits
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
