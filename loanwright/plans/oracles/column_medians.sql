-- Exact median of every numeric training column.
SELECT 'SK_ID_CURR' AS "column", median(CAST(SK_ID_CURR AS DOUBLE)) AS median FROM application_train
UNION ALL SELECT 'TARGET' AS "column", median(CAST(TARGET AS DOUBLE)) AS median FROM application_train
UNION ALL SELECT 'CNT_CHILDREN' AS "column", median(CAST(CNT_CHILDREN AS DOUBLE)) AS median FROM application_train
UNION ALL SELECT 'AMT_INCOME_TOTAL' AS "column", median(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS median FROM application_train
UNION ALL SELECT 'AMT_CREDIT' AS "column", median(CAST(AMT_CREDIT AS DOUBLE)) AS median FROM application_train
UNION ALL SELECT 'AMT_ANNUITY' AS "column", median(CAST(AMT_ANNUITY AS DOUBLE)) AS median FROM application_train
UNION ALL SELECT 'AMT_GOODS_PRICE' AS "column", median(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS median FROM application_train
UNION ALL SELECT 'DAYS_BIRTH' AS "column", median(CAST(DAYS_BIRTH AS DOUBLE)) AS median FROM application_train
UNION ALL SELECT 'DAYS_EMPLOYED' AS "column", median(CAST(DAYS_EMPLOYED AS DOUBLE)) AS median FROM application_train
UNION ALL SELECT 'OWN_CAR_AGE' AS "column", median(CAST(OWN_CAR_AGE AS DOUBLE)) AS median FROM application_train
UNION ALL SELECT 'REGION_RATING_CLIENT' AS "column", median(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS median FROM application_train
UNION ALL SELECT 'EXT_SOURCE_1' AS "column", median(CAST(EXT_SOURCE_1 AS DOUBLE)) AS median FROM application_train
UNION ALL SELECT 'EXT_SOURCE_2' AS "column", median(CAST(EXT_SOURCE_2 AS DOUBLE)) AS median FROM application_train
UNION ALL SELECT 'EXT_SOURCE_3' AS "column", median(CAST(EXT_SOURCE_3 AS DOUBLE)) AS median FROM application_train
UNION ALL SELECT 'DAYS_LAST_PHONE_CHANGE' AS "column", median(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) AS median FROM application_train
UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS "column", median(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) AS median FROM application_train
UNION ALL SELECT 'LEGACY_SCORE' AS "column", median(CAST(LEGACY_SCORE AS DOUBLE)) AS median FROM application_train
