-- Training columns without any value.
SELECT 'SK_ID_CURR' AS "column" FROM application_train HAVING count(SK_ID_CURR) = 0
UNION ALL SELECT 'TARGET' AS "column" FROM application_train HAVING count(TARGET) = 0
UNION ALL SELECT 'CNT_CHILDREN' AS "column" FROM application_train HAVING count(CNT_CHILDREN) = 0
UNION ALL SELECT 'AMT_INCOME_TOTAL' AS "column" FROM application_train HAVING count(AMT_INCOME_TOTAL) = 0
UNION ALL SELECT 'AMT_CREDIT' AS "column" FROM application_train HAVING count(AMT_CREDIT) = 0
UNION ALL SELECT 'AMT_ANNUITY' AS "column" FROM application_train HAVING count(AMT_ANNUITY) = 0
UNION ALL SELECT 'AMT_GOODS_PRICE' AS "column" FROM application_train HAVING count(AMT_GOODS_PRICE) = 0
UNION ALL SELECT 'DAYS_BIRTH' AS "column" FROM application_train HAVING count(DAYS_BIRTH) = 0
UNION ALL SELECT 'DAYS_EMPLOYED' AS "column" FROM application_train HAVING count(DAYS_EMPLOYED) = 0
UNION ALL SELECT 'OWN_CAR_AGE' AS "column" FROM application_train HAVING count(OWN_CAR_AGE) = 0
UNION ALL SELECT 'REGION_RATING_CLIENT' AS "column" FROM application_train HAVING count(REGION_RATING_CLIENT) = 0
UNION ALL SELECT 'EXT_SOURCE_1' AS "column" FROM application_train HAVING count(EXT_SOURCE_1) = 0
UNION ALL SELECT 'EXT_SOURCE_2' AS "column" FROM application_train HAVING count(EXT_SOURCE_2) = 0
UNION ALL SELECT 'EXT_SOURCE_3' AS "column" FROM application_train HAVING count(EXT_SOURCE_3) = 0
UNION ALL SELECT 'DAYS_LAST_PHONE_CHANGE' AS "column" FROM application_train HAVING count(DAYS_LAST_PHONE_CHANGE) = 0
UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS "column" FROM application_train HAVING count(AMT_REQ_CREDIT_BUREAU_YEAR) = 0
UNION ALL SELECT 'LEGACY_SCORE' AS "column" FROM application_train HAVING count(LEGACY_SCORE) = 0
UNION ALL SELECT 'NAME_CONTRACT_TYPE' AS "column" FROM application_train HAVING count(NAME_CONTRACT_TYPE) = 0
UNION ALL SELECT 'CODE_GENDER' AS "column" FROM application_train HAVING count(CODE_GENDER) = 0
UNION ALL SELECT 'FLAG_OWN_CAR' AS "column" FROM application_train HAVING count(FLAG_OWN_CAR) = 0
UNION ALL SELECT 'FLAG_OWN_REALTY' AS "column" FROM application_train HAVING count(FLAG_OWN_REALTY) = 0
UNION ALL SELECT 'NAME_TYPE_SUITE' AS "column" FROM application_train HAVING count(NAME_TYPE_SUITE) = 0
UNION ALL SELECT 'NAME_INCOME_TYPE' AS "column" FROM application_train HAVING count(NAME_INCOME_TYPE) = 0
UNION ALL SELECT 'NAME_EDUCATION_TYPE' AS "column" FROM application_train HAVING count(NAME_EDUCATION_TYPE) = 0
UNION ALL SELECT 'NAME_FAMILY_STATUS' AS "column" FROM application_train HAVING count(NAME_FAMILY_STATUS) = 0
UNION ALL SELECT 'OCCUPATION_TYPE' AS "column" FROM application_train HAVING count(OCCUPATION_TYPE) = 0
UNION ALL SELECT 'ORGANIZATION_TYPE' AS "column" FROM application_train HAVING count(ORGANIZATION_TYPE) = 0
