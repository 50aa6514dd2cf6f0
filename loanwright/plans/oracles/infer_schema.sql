-- Type, presence, 0/1 flag and closed string domain of every training column.
SELECT 'SK_ID_CURR' AS "column", 'INT' AS type, count(SK_ID_CURR) = count(*) AS required, count(*) FILTER (WHERE SK_ID_CURR NOT IN (0, 1)) = 0 AS is_boolean, NULL::VARCHAR[] AS domain FROM application_train
UNION ALL SELECT 'TARGET' AS "column", 'INT' AS type, count(TARGET) = count(*) AS required, count(*) FILTER (WHERE TARGET NOT IN (0, 1)) = 0 AS is_boolean, NULL::VARCHAR[] AS domain FROM application_train
UNION ALL SELECT 'NAME_CONTRACT_TYPE' AS "column", 'STRING' AS type, count(NAME_CONTRACT_TYPE) = count(*) AS required, false AS is_boolean, CASE WHEN count(DISTINCT NAME_CONTRACT_TYPE) <= 100 THEN list_sort(list(DISTINCT NAME_CONTRACT_TYPE) FILTER (WHERE NAME_CONTRACT_TYPE IS NOT NULL)) END AS domain FROM application_train
UNION ALL SELECT 'CODE_GENDER' AS "column", 'STRING' AS type, count(CODE_GENDER) = count(*) AS required, false AS is_boolean, CASE WHEN count(DISTINCT CODE_GENDER) <= 100 THEN list_sort(list(DISTINCT CODE_GENDER) FILTER (WHERE CODE_GENDER IS NOT NULL)) END AS domain FROM application_train
UNION ALL SELECT 'FLAG_OWN_CAR' AS "column", 'STRING' AS type, count(FLAG_OWN_CAR) = count(*) AS required, false AS is_boolean, CASE WHEN count(DISTINCT FLAG_OWN_CAR) <= 100 THEN list_sort(list(DISTINCT FLAG_OWN_CAR) FILTER (WHERE FLAG_OWN_CAR IS NOT NULL)) END AS domain FROM application_train
UNION ALL SELECT 'FLAG_OWN_REALTY' AS "column", 'STRING' AS type, count(FLAG_OWN_REALTY) = count(*) AS required, false AS is_boolean, CASE WHEN count(DISTINCT FLAG_OWN_REALTY) <= 100 THEN list_sort(list(DISTINCT FLAG_OWN_REALTY) FILTER (WHERE FLAG_OWN_REALTY IS NOT NULL)) END AS domain FROM application_train
UNION ALL SELECT 'CNT_CHILDREN' AS "column", 'INT' AS type, count(CNT_CHILDREN) = count(*) AS required, count(*) FILTER (WHERE CNT_CHILDREN NOT IN (0, 1)) = 0 AS is_boolean, NULL::VARCHAR[] AS domain FROM application_train
UNION ALL SELECT 'AMT_INCOME_TOTAL' AS "column", 'FLOAT' AS type, count(AMT_INCOME_TOTAL) = count(*) AS required, false AS is_boolean, NULL::VARCHAR[] AS domain FROM application_train
UNION ALL SELECT 'AMT_CREDIT' AS "column", 'FLOAT' AS type, count(AMT_CREDIT) = count(*) AS required, false AS is_boolean, NULL::VARCHAR[] AS domain FROM application_train
UNION ALL SELECT 'AMT_ANNUITY' AS "column", 'FLOAT' AS type, count(AMT_ANNUITY) = count(*) AS required, false AS is_boolean, NULL::VARCHAR[] AS domain FROM application_train
UNION ALL SELECT 'AMT_GOODS_PRICE' AS "column", 'FLOAT' AS type, count(AMT_GOODS_PRICE) = count(*) AS required, false AS is_boolean, NULL::VARCHAR[] AS domain FROM application_train
UNION ALL SELECT 'NAME_TYPE_SUITE' AS "column", 'STRING' AS type, count(NAME_TYPE_SUITE) = count(*) AS required, false AS is_boolean, CASE WHEN count(DISTINCT NAME_TYPE_SUITE) <= 100 THEN list_sort(list(DISTINCT NAME_TYPE_SUITE) FILTER (WHERE NAME_TYPE_SUITE IS NOT NULL)) END AS domain FROM application_train
UNION ALL SELECT 'NAME_INCOME_TYPE' AS "column", 'STRING' AS type, count(NAME_INCOME_TYPE) = count(*) AS required, false AS is_boolean, CASE WHEN count(DISTINCT NAME_INCOME_TYPE) <= 100 THEN list_sort(list(DISTINCT NAME_INCOME_TYPE) FILTER (WHERE NAME_INCOME_TYPE IS NOT NULL)) END AS domain FROM application_train
UNION ALL SELECT 'NAME_EDUCATION_TYPE' AS "column", 'STRING' AS type, count(NAME_EDUCATION_TYPE) = count(*) AS required, false AS is_boolean, CASE WHEN count(DISTINCT NAME_EDUCATION_TYPE) <= 100 THEN list_sort(list(DISTINCT NAME_EDUCATION_TYPE) FILTER (WHERE NAME_EDUCATION_TYPE IS NOT NULL)) END AS domain FROM application_train
UNION ALL SELECT 'NAME_FAMILY_STATUS' AS "column", 'STRING' AS type, count(NAME_FAMILY_STATUS) = count(*) AS required, false AS is_boolean, CASE WHEN count(DISTINCT NAME_FAMILY_STATUS) <= 100 THEN list_sort(list(DISTINCT NAME_FAMILY_STATUS) FILTER (WHERE NAME_FAMILY_STATUS IS NOT NULL)) END AS domain FROM application_train
UNION ALL SELECT 'DAYS_BIRTH' AS "column", 'INT' AS type, count(DAYS_BIRTH) = count(*) AS required, count(*) FILTER (WHERE DAYS_BIRTH NOT IN (0, 1)) = 0 AS is_boolean, NULL::VARCHAR[] AS domain FROM application_train
UNION ALL SELECT 'DAYS_EMPLOYED' AS "column", 'INT' AS type, count(DAYS_EMPLOYED) = count(*) AS required, count(*) FILTER (WHERE DAYS_EMPLOYED NOT IN (0, 1)) = 0 AS is_boolean, NULL::VARCHAR[] AS domain FROM application_train
UNION ALL SELECT 'OWN_CAR_AGE' AS "column", 'FLOAT' AS type, count(OWN_CAR_AGE) = count(*) AS required, false AS is_boolean, NULL::VARCHAR[] AS domain FROM application_train
UNION ALL SELECT 'OCCUPATION_TYPE' AS "column", 'STRING' AS type, count(OCCUPATION_TYPE) = count(*) AS required, false AS is_boolean, CASE WHEN count(DISTINCT OCCUPATION_TYPE) <= 100 THEN list_sort(list(DISTINCT OCCUPATION_TYPE) FILTER (WHERE OCCUPATION_TYPE IS NOT NULL)) END AS domain FROM application_train
UNION ALL SELECT 'ORGANIZATION_TYPE' AS "column", 'STRING' AS type, count(ORGANIZATION_TYPE) = count(*) AS required, false AS is_boolean, CASE WHEN count(DISTINCT ORGANIZATION_TYPE) <= 100 THEN list_sort(list(DISTINCT ORGANIZATION_TYPE) FILTER (WHERE ORGANIZATION_TYPE IS NOT NULL)) END AS domain FROM application_train
UNION ALL SELECT 'REGION_RATING_CLIENT' AS "column", 'INT' AS type, count(REGION_RATING_CLIENT) = count(*) AS required, count(*) FILTER (WHERE REGION_RATING_CLIENT NOT IN (0, 1)) = 0 AS is_boolean, NULL::VARCHAR[] AS domain FROM application_train
UNION ALL SELECT 'EXT_SOURCE_1' AS "column", 'FLOAT' AS type, count(EXT_SOURCE_1) = count(*) AS required, false AS is_boolean, NULL::VARCHAR[] AS domain FROM application_train
UNION ALL SELECT 'EXT_SOURCE_2' AS "column", 'FLOAT' AS type, count(EXT_SOURCE_2) = count(*) AS required, false AS is_boolean, NULL::VARCHAR[] AS domain FROM application_train
UNION ALL SELECT 'EXT_SOURCE_3' AS "column", 'FLOAT' AS type, count(EXT_SOURCE_3) = count(*) AS required, false AS is_boolean, NULL::VARCHAR[] AS domain FROM application_train
UNION ALL SELECT 'DAYS_LAST_PHONE_CHANGE' AS "column", 'FLOAT' AS type, count(DAYS_LAST_PHONE_CHANGE) = count(*) AS required, false AS is_boolean, NULL::VARCHAR[] AS domain FROM application_train
UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS "column", 'FLOAT' AS type, count(AMT_REQ_CREDIT_BUREAU_YEAR) = count(*) AS required, false AS is_boolean, NULL::VARCHAR[] AS domain FROM application_train
UNION ALL SELECT 'LEGACY_SCORE' AS "column", 'FLOAT' AS type, count(LEGACY_SCORE) = count(*) AS required, false AS is_boolean, NULL::VARCHAR[] AS domain FROM application_train
