-- Counts, distinct values and mean length of every string training column.
SELECT 'NAME_CONTRACT_TYPE' AS "column", count(NAME_CONTRACT_TYPE) AS present, count(*) - count(NAME_CONTRACT_TYPE) AS missing, count(DISTINCT NAME_CONTRACT_TYPE) AS "distinct", avg(length(NAME_CONTRACT_TYPE))::DOUBLE AS avg_length FROM application_train
UNION ALL SELECT 'CODE_GENDER' AS "column", count(CODE_GENDER) AS present, count(*) - count(CODE_GENDER) AS missing, count(DISTINCT CODE_GENDER) AS "distinct", avg(length(CODE_GENDER))::DOUBLE AS avg_length FROM application_train
UNION ALL SELECT 'FLAG_OWN_CAR' AS "column", count(FLAG_OWN_CAR) AS present, count(*) - count(FLAG_OWN_CAR) AS missing, count(DISTINCT FLAG_OWN_CAR) AS "distinct", avg(length(FLAG_OWN_CAR))::DOUBLE AS avg_length FROM application_train
UNION ALL SELECT 'FLAG_OWN_REALTY' AS "column", count(FLAG_OWN_REALTY) AS present, count(*) - count(FLAG_OWN_REALTY) AS missing, count(DISTINCT FLAG_OWN_REALTY) AS "distinct", avg(length(FLAG_OWN_REALTY))::DOUBLE AS avg_length FROM application_train
UNION ALL SELECT 'NAME_TYPE_SUITE' AS "column", count(NAME_TYPE_SUITE) AS present, count(*) - count(NAME_TYPE_SUITE) AS missing, count(DISTINCT NAME_TYPE_SUITE) AS "distinct", avg(length(NAME_TYPE_SUITE))::DOUBLE AS avg_length FROM application_train
UNION ALL SELECT 'NAME_INCOME_TYPE' AS "column", count(NAME_INCOME_TYPE) AS present, count(*) - count(NAME_INCOME_TYPE) AS missing, count(DISTINCT NAME_INCOME_TYPE) AS "distinct", avg(length(NAME_INCOME_TYPE))::DOUBLE AS avg_length FROM application_train
UNION ALL SELECT 'NAME_EDUCATION_TYPE' AS "column", count(NAME_EDUCATION_TYPE) AS present, count(*) - count(NAME_EDUCATION_TYPE) AS missing, count(DISTINCT NAME_EDUCATION_TYPE) AS "distinct", avg(length(NAME_EDUCATION_TYPE))::DOUBLE AS avg_length FROM application_train
UNION ALL SELECT 'NAME_FAMILY_STATUS' AS "column", count(NAME_FAMILY_STATUS) AS present, count(*) - count(NAME_FAMILY_STATUS) AS missing, count(DISTINCT NAME_FAMILY_STATUS) AS "distinct", avg(length(NAME_FAMILY_STATUS))::DOUBLE AS avg_length FROM application_train
UNION ALL SELECT 'OCCUPATION_TYPE' AS "column", count(OCCUPATION_TYPE) AS present, count(*) - count(OCCUPATION_TYPE) AS missing, count(DISTINCT OCCUPATION_TYPE) AS "distinct", avg(length(OCCUPATION_TYPE))::DOUBLE AS avg_length FROM application_train
UNION ALL SELECT 'ORGANIZATION_TYPE' AS "column", count(ORGANIZATION_TYPE) AS present, count(*) - count(ORGANIZATION_TYPE) AS missing, count(DISTINCT ORGANIZATION_TYPE) AS "distinct", avg(length(ORGANIZATION_TYPE))::DOUBLE AS avg_length FROM application_train
