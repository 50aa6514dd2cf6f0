-- Per applicant: earlier applications by contract status.
SELECT SK_ID_CURR,
  count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS PREV_APP_APPROVED_COUNT,
  count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Canceled') AS PREV_APP_CANCELED_COUNT,
  count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS PREV_APP_REFUSED_COUNT,
  count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Unused offer') AS PREV_APP_UNUSED_OFFER_COUNT
FROM prev_applications
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
