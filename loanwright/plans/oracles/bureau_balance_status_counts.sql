-- Per applicant: monthly statuses over all credits, each credit row matched to its history.
SELECT c.SK_ID_CURR,
  coalesce(sum(CASE WHEN b.STATUS = 'C' THEN 1 ELSE 0 END), 0)::BIGINT AS BUREAU_BALANCE_STATUS_C_COUNT,
  coalesce(sum(CASE WHEN b.STATUS = 'X' THEN 1 ELSE 0 END), 0)::BIGINT AS BUREAU_BALANCE_STATUS_X_COUNT,
  coalesce(sum(CASE WHEN b.STATUS = '0' THEN 1 ELSE 0 END), 0)::BIGINT AS BUREAU_BALANCE_STATUS_0_COUNT,
  coalesce(sum(CASE WHEN b.STATUS = '1' THEN 1 ELSE 0 END), 0)::BIGINT AS BUREAU_BALANCE_STATUS_1_COUNT,
  coalesce(sum(CASE WHEN b.STATUS = '2' THEN 1 ELSE 0 END), 0)::BIGINT AS BUREAU_BALANCE_STATUS_2_COUNT,
  coalesce(sum(CASE WHEN b.STATUS = '3' THEN 1 ELSE 0 END), 0)::BIGINT AS BUREAU_BALANCE_STATUS_3_COUNT,
  coalesce(sum(CASE WHEN b.STATUS = '4' THEN 1 ELSE 0 END), 0)::BIGINT AS BUREAU_BALANCE_STATUS_4_COUNT,
  coalesce(sum(CASE WHEN b.STATUS = '5' THEN 1 ELSE 0 END), 0)::BIGINT AS BUREAU_BALANCE_STATUS_5_COUNT
FROM bureau_credits c LEFT JOIN bureau_balance b ON b.SK_ID_BUREAU = c.SK_ID_BUREAU
WHERE c.SK_ID_CURR IS NOT NULL
GROUP BY c.SK_ID_CURR
