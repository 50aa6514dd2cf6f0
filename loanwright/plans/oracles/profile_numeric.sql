-- Counts, moments, zeros, min, exact median and max of every numeric training column.
SELECT 'SK_ID_CURR' AS "column", 'INT' AS type, count(SK_ID_CURR) AS present, count(*) - count(SK_ID_CURR) AS missing, avg(CAST(SK_ID_CURR AS DOUBLE)) AS mean, stddev_pop(CAST(SK_ID_CURR AS DOUBLE)) AS std_dev, count(*) FILTER (WHERE SK_ID_CURR = 0) AS zeros, min(CAST(SK_ID_CURR AS DOUBLE)) AS min, median(CAST(SK_ID_CURR AS DOUBLE)) AS median, max(CAST(SK_ID_CURR AS DOUBLE)) AS max FROM application_train
UNION ALL SELECT 'TARGET' AS "column", 'INT' AS type, count(TARGET) AS present, count(*) - count(TARGET) AS missing, avg(CAST(TARGET AS DOUBLE)) AS mean, stddev_pop(CAST(TARGET AS DOUBLE)) AS std_dev, count(*) FILTER (WHERE TARGET = 0) AS zeros, min(CAST(TARGET AS DOUBLE)) AS min, median(CAST(TARGET AS DOUBLE)) AS median, max(CAST(TARGET AS DOUBLE)) AS max FROM application_train
UNION ALL SELECT 'CNT_CHILDREN' AS "column", 'INT' AS type, count(CNT_CHILDREN) AS present, count(*) - count(CNT_CHILDREN) AS missing, avg(CAST(CNT_CHILDREN AS DOUBLE)) AS mean, stddev_pop(CAST(CNT_CHILDREN AS DOUBLE)) AS std_dev, count(*) FILTER (WHERE CNT_CHILDREN = 0) AS zeros, min(CAST(CNT_CHILDREN AS DOUBLE)) AS min, median(CAST(CNT_CHILDREN AS DOUBLE)) AS median, max(CAST(CNT_CHILDREN AS DOUBLE)) AS max FROM application_train
UNION ALL SELECT 'AMT_INCOME_TOTAL' AS "column", 'FLOAT' AS type, count(AMT_INCOME_TOTAL) AS present, count(*) - count(AMT_INCOME_TOTAL) AS missing, avg(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS mean, stddev_pop(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS std_dev, count(*) FILTER (WHERE AMT_INCOME_TOTAL = 0) AS zeros, min(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS min, median(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS median, max(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS max FROM application_train
UNION ALL SELECT 'AMT_CREDIT' AS "column", 'FLOAT' AS type, count(AMT_CREDIT) AS present, count(*) - count(AMT_CREDIT) AS missing, avg(CAST(AMT_CREDIT AS DOUBLE)) AS mean, stddev_pop(CAST(AMT_CREDIT AS DOUBLE)) AS std_dev, count(*) FILTER (WHERE AMT_CREDIT = 0) AS zeros, min(CAST(AMT_CREDIT AS DOUBLE)) AS min, median(CAST(AMT_CREDIT AS DOUBLE)) AS median, max(CAST(AMT_CREDIT AS DOUBLE)) AS max FROM application_train
UNION ALL SELECT 'AMT_ANNUITY' AS "column", 'FLOAT' AS type, count(AMT_ANNUITY) AS present, count(*) - count(AMT_ANNUITY) AS missing, avg(CAST(AMT_ANNUITY AS DOUBLE)) AS mean, stddev_pop(CAST(AMT_ANNUITY AS DOUBLE)) AS std_dev, count(*) FILTER (WHERE AMT_ANNUITY = 0) AS zeros, min(CAST(AMT_ANNUITY AS DOUBLE)) AS min, median(CAST(AMT_ANNUITY AS DOUBLE)) AS median, max(CAST(AMT_ANNUITY AS DOUBLE)) AS max FROM application_train
UNION ALL SELECT 'AMT_GOODS_PRICE' AS "column", 'FLOAT' AS type, count(AMT_GOODS_PRICE) AS present, count(*) - count(AMT_GOODS_PRICE) AS missing, avg(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS mean, stddev_pop(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS std_dev, count(*) FILTER (WHERE AMT_GOODS_PRICE = 0) AS zeros, min(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS min, median(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS median, max(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS max FROM application_train
UNION ALL SELECT 'DAYS_BIRTH' AS "column", 'INT' AS type, count(DAYS_BIRTH) AS present, count(*) - count(DAYS_BIRTH) AS missing, avg(CAST(DAYS_BIRTH AS DOUBLE)) AS mean, stddev_pop(CAST(DAYS_BIRTH AS DOUBLE)) AS std_dev, count(*) FILTER (WHERE DAYS_BIRTH = 0) AS zeros, min(CAST(DAYS_BIRTH AS DOUBLE)) AS min, median(CAST(DAYS_BIRTH AS DOUBLE)) AS median, max(CAST(DAYS_BIRTH AS DOUBLE)) AS max FROM application_train
UNION ALL SELECT 'DAYS_EMPLOYED' AS "column", 'INT' AS type, count(DAYS_EMPLOYED) AS present, count(*) - count(DAYS_EMPLOYED) AS missing, avg(CAST(DAYS_EMPLOYED AS DOUBLE)) AS mean, stddev_pop(CAST(DAYS_EMPLOYED AS DOUBLE)) AS std_dev, count(*) FILTER (WHERE DAYS_EMPLOYED = 0) AS zeros, min(CAST(DAYS_EMPLOYED AS DOUBLE)) AS min, median(CAST(DAYS_EMPLOYED AS DOUBLE)) AS median, max(CAST(DAYS_EMPLOYED AS DOUBLE)) AS max FROM application_train
UNION ALL SELECT 'OWN_CAR_AGE' AS "column", 'FLOAT' AS type, count(OWN_CAR_AGE) AS present, count(*) - count(OWN_CAR_AGE) AS missing, avg(CAST(OWN_CAR_AGE AS DOUBLE)) AS mean, stddev_pop(CAST(OWN_CAR_AGE AS DOUBLE)) AS std_dev, count(*) FILTER (WHERE OWN_CAR_AGE = 0) AS zeros, min(CAST(OWN_CAR_AGE AS DOUBLE)) AS min, median(CAST(OWN_CAR_AGE AS DOUBLE)) AS median, max(CAST(OWN_CAR_AGE AS DOUBLE)) AS max FROM application_train
UNION ALL SELECT 'REGION_RATING_CLIENT' AS "column", 'INT' AS type, count(REGION_RATING_CLIENT) AS present, count(*) - count(REGION_RATING_CLIENT) AS missing, avg(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS mean, stddev_pop(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS std_dev, count(*) FILTER (WHERE REGION_RATING_CLIENT = 0) AS zeros, min(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS min, median(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS median, max(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS max FROM application_train
UNION ALL SELECT 'EXT_SOURCE_1' AS "column", 'FLOAT' AS type, count(EXT_SOURCE_1) AS present, count(*) - count(EXT_SOURCE_1) AS missing, avg(CAST(EXT_SOURCE_1 AS DOUBLE)) AS mean, stddev_pop(CAST(EXT_SOURCE_1 AS DOUBLE)) AS std_dev, count(*) FILTER (WHERE EXT_SOURCE_1 = 0) AS zeros, min(CAST(EXT_SOURCE_1 AS DOUBLE)) AS min, median(CAST(EXT_SOURCE_1 AS DOUBLE)) AS median, max(CAST(EXT_SOURCE_1 AS DOUBLE)) AS max FROM application_train
UNION ALL SELECT 'EXT_SOURCE_2' AS "column", 'FLOAT' AS type, count(EXT_SOURCE_2) AS present, count(*) - count(EXT_SOURCE_2) AS missing, avg(CAST(EXT_SOURCE_2 AS DOUBLE)) AS mean, stddev_pop(CAST(EXT_SOURCE_2 AS DOUBLE)) AS std_dev, count(*) FILTER (WHERE EXT_SOURCE_2 = 0) AS zeros, min(CAST(EXT_SOURCE_2 AS DOUBLE)) AS min, median(CAST(EXT_SOURCE_2 AS DOUBLE)) AS median, max(CAST(EXT_SOURCE_2 AS DOUBLE)) AS max FROM application_train
UNION ALL SELECT 'EXT_SOURCE_3' AS "column", 'FLOAT' AS type, count(EXT_SOURCE_3) AS present, count(*) - count(EXT_SOURCE_3) AS missing, avg(CAST(EXT_SOURCE_3 AS DOUBLE)) AS mean, stddev_pop(CAST(EXT_SOURCE_3 AS DOUBLE)) AS std_dev, count(*) FILTER (WHERE EXT_SOURCE_3 = 0) AS zeros, min(CAST(EXT_SOURCE_3 AS DOUBLE)) AS min, median(CAST(EXT_SOURCE_3 AS DOUBLE)) AS median, max(CAST(EXT_SOURCE_3 AS DOUBLE)) AS max FROM application_train
UNION ALL SELECT 'DAYS_LAST_PHONE_CHANGE' AS "column", 'FLOAT' AS type, count(DAYS_LAST_PHONE_CHANGE) AS present, count(*) - count(DAYS_LAST_PHONE_CHANGE) AS missing, avg(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) AS mean, stddev_pop(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) AS std_dev, count(*) FILTER (WHERE DAYS_LAST_PHONE_CHANGE = 0) AS zeros, min(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) AS min, median(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) AS median, max(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) AS max FROM application_train
UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS "column", 'FLOAT' AS type, count(AMT_REQ_CREDIT_BUREAU_YEAR) AS present, count(*) - count(AMT_REQ_CREDIT_BUREAU_YEAR) AS missing, avg(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) AS mean, stddev_pop(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) AS std_dev, count(*) FILTER (WHERE AMT_REQ_CREDIT_BUREAU_YEAR = 0) AS zeros, min(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) AS min, median(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) AS median, max(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) AS max FROM application_train
UNION ALL SELECT 'LEGACY_SCORE' AS "column", 'FLOAT' AS type, count(LEGACY_SCORE) AS present, count(*) - count(LEGACY_SCORE) AS missing, avg(CAST(LEGACY_SCORE AS DOUBLE)) AS mean, stddev_pop(CAST(LEGACY_SCORE AS DOUBLE)) AS std_dev, count(*) FILTER (WHERE LEGACY_SCORE = 0) AS zeros, min(CAST(LEGACY_SCORE AS DOUBLE)) AS min, median(CAST(LEGACY_SCORE AS DOUBLE)) AS median, max(CAST(LEGACY_SCORE AS DOUBLE)) AS max FROM application_train
