-- Fill values learned on the training applications: exact medians for numbers, modes for the rest.
SELECT 'NAME_CONTRACT_TYPE' AS "column", 'mode' AS kind, NULL::DOUBLE AS median, (SELECT value FROM (SELECT NAME_CONTRACT_TYPE AS value, count(*) AS k FROM application_train WHERE NAME_CONTRACT_TYPE IS NOT NULL GROUP BY 1 ORDER BY k DESC, value LIMIT 1)) AS mode FROM application_train HAVING count(NAME_CONTRACT_TYPE) > 0
UNION ALL SELECT 'CODE_GENDER' AS "column", 'mode' AS kind, NULL::DOUBLE AS median, (SELECT value FROM (SELECT CODE_GENDER AS value, count(*) AS k FROM application_train WHERE CODE_GENDER IS NOT NULL GROUP BY 1 ORDER BY k DESC, value LIMIT 1)) AS mode FROM application_train HAVING count(CODE_GENDER) > 0
UNION ALL SELECT 'FLAG_OWN_CAR' AS "column", 'mode' AS kind, NULL::DOUBLE AS median, (SELECT value FROM (SELECT FLAG_OWN_CAR AS value, count(*) AS k FROM application_train WHERE FLAG_OWN_CAR IS NOT NULL GROUP BY 1 ORDER BY k DESC, value LIMIT 1)) AS mode FROM application_train HAVING count(FLAG_OWN_CAR) > 0
UNION ALL SELECT 'FLAG_OWN_REALTY' AS "column", 'mode' AS kind, NULL::DOUBLE AS median, (SELECT value FROM (SELECT FLAG_OWN_REALTY AS value, count(*) AS k FROM application_train WHERE FLAG_OWN_REALTY IS NOT NULL GROUP BY 1 ORDER BY k DESC, value LIMIT 1)) AS mode FROM application_train HAVING count(FLAG_OWN_REALTY) > 0
UNION ALL SELECT 'CNT_CHILDREN' AS "column", 'median' AS kind, median(CAST(CNT_CHILDREN AS DOUBLE)) AS median, NULL::VARCHAR AS mode FROM application_train HAVING count(CNT_CHILDREN) > 0
UNION ALL SELECT 'AMT_INCOME_TOTAL' AS "column", 'median' AS kind, median(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS median, NULL::VARCHAR AS mode FROM application_train HAVING count(AMT_INCOME_TOTAL) > 0
UNION ALL SELECT 'AMT_CREDIT' AS "column", 'median' AS kind, median(CAST(AMT_CREDIT AS DOUBLE)) AS median, NULL::VARCHAR AS mode FROM application_train HAVING count(AMT_CREDIT) > 0
UNION ALL SELECT 'AMT_ANNUITY' AS "column", 'median' AS kind, median(CAST(AMT_ANNUITY AS DOUBLE)) AS median, NULL::VARCHAR AS mode FROM application_train HAVING count(AMT_ANNUITY) > 0
UNION ALL SELECT 'AMT_GOODS_PRICE' AS "column", 'median' AS kind, median(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS median, NULL::VARCHAR AS mode FROM application_train HAVING count(AMT_GOODS_PRICE) > 0
UNION ALL SELECT 'NAME_TYPE_SUITE' AS "column", 'mode' AS kind, NULL::DOUBLE AS median, (SELECT value FROM (SELECT NAME_TYPE_SUITE AS value, count(*) AS k FROM application_train WHERE NAME_TYPE_SUITE IS NOT NULL GROUP BY 1 ORDER BY k DESC, value LIMIT 1)) AS mode FROM application_train HAVING count(NAME_TYPE_SUITE) > 0
UNION ALL SELECT 'NAME_INCOME_TYPE' AS "column", 'mode' AS kind, NULL::DOUBLE AS median, (SELECT value FROM (SELECT NAME_INCOME_TYPE AS value, count(*) AS k FROM application_train WHERE NAME_INCOME_TYPE IS NOT NULL GROUP BY 1 ORDER BY k DESC, value LIMIT 1)) AS mode FROM application_train HAVING count(NAME_INCOME_TYPE) > 0
UNION ALL SELECT 'NAME_EDUCATION_TYPE' AS "column", 'mode' AS kind, NULL::DOUBLE AS median, (SELECT value FROM (SELECT NAME_EDUCATION_TYPE AS value, count(*) AS k FROM application_train WHERE NAME_EDUCATION_TYPE IS NOT NULL GROUP BY 1 ORDER BY k DESC, value LIMIT 1)) AS mode FROM application_train HAVING count(NAME_EDUCATION_TYPE) > 0
UNION ALL SELECT 'NAME_FAMILY_STATUS' AS "column", 'mode' AS kind, NULL::DOUBLE AS median, (SELECT value FROM (SELECT NAME_FAMILY_STATUS AS value, count(*) AS k FROM application_train WHERE NAME_FAMILY_STATUS IS NOT NULL GROUP BY 1 ORDER BY k DESC, value LIMIT 1)) AS mode FROM application_train HAVING count(NAME_FAMILY_STATUS) > 0
UNION ALL SELECT 'DAYS_BIRTH' AS "column", 'median' AS kind, median(CAST(DAYS_BIRTH AS DOUBLE)) AS median, NULL::VARCHAR AS mode FROM application_train HAVING count(DAYS_BIRTH) > 0
UNION ALL SELECT 'DAYS_EMPLOYED' AS "column", 'median' AS kind, median(CAST(DAYS_EMPLOYED AS DOUBLE)) AS median, NULL::VARCHAR AS mode FROM application_train HAVING count(DAYS_EMPLOYED) > 0
UNION ALL SELECT 'OWN_CAR_AGE' AS "column", 'median' AS kind, median(CAST(OWN_CAR_AGE AS DOUBLE)) AS median, NULL::VARCHAR AS mode FROM application_train HAVING count(OWN_CAR_AGE) > 0
UNION ALL SELECT 'OCCUPATION_TYPE' AS "column", 'mode' AS kind, NULL::DOUBLE AS median, (SELECT value FROM (SELECT OCCUPATION_TYPE AS value, count(*) AS k FROM application_train WHERE OCCUPATION_TYPE IS NOT NULL GROUP BY 1 ORDER BY k DESC, value LIMIT 1)) AS mode FROM application_train HAVING count(OCCUPATION_TYPE) > 0
UNION ALL SELECT 'ORGANIZATION_TYPE' AS "column", 'mode' AS kind, NULL::DOUBLE AS median, (SELECT value FROM (SELECT ORGANIZATION_TYPE AS value, count(*) AS k FROM application_train WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY 1 ORDER BY k DESC, value LIMIT 1)) AS mode FROM application_train HAVING count(ORGANIZATION_TYPE) > 0
UNION ALL SELECT 'REGION_RATING_CLIENT' AS "column", 'median' AS kind, median(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS median, NULL::VARCHAR AS mode FROM application_train HAVING count(REGION_RATING_CLIENT) > 0
UNION ALL SELECT 'EXT_SOURCE_1' AS "column", 'median' AS kind, median(CAST(EXT_SOURCE_1 AS DOUBLE)) AS median, NULL::VARCHAR AS mode FROM application_train HAVING count(EXT_SOURCE_1) > 0
UNION ALL SELECT 'EXT_SOURCE_2' AS "column", 'median' AS kind, median(CAST(EXT_SOURCE_2 AS DOUBLE)) AS median, NULL::VARCHAR AS mode FROM application_train HAVING count(EXT_SOURCE_2) > 0
UNION ALL SELECT 'EXT_SOURCE_3' AS "column", 'median' AS kind, median(CAST(EXT_SOURCE_3 AS DOUBLE)) AS median, NULL::VARCHAR AS mode FROM application_train HAVING count(EXT_SOURCE_3) > 0
UNION ALL SELECT 'DAYS_LAST_PHONE_CHANGE' AS "column", 'median' AS kind, median(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) AS median, NULL::VARCHAR AS mode FROM application_train HAVING count(DAYS_LAST_PHONE_CHANGE) > 0
UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS "column", 'median' AS kind, median(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) AS median, NULL::VARCHAR AS mode FROM application_train HAVING count(AMT_REQ_CREDIT_BUREAU_YEAR) > 0
UNION ALL SELECT 'LEGACY_SCORE' AS "column", 'median' AS kind, median(CAST(LEGACY_SCORE AS DOUBLE)) AS median, NULL::VARCHAR AS mode FROM application_train HAVING count(LEGACY_SCORE) > 0
