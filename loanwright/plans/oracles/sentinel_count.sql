-- How many employment-days values equal the sentinel.
SELECT 'DAYS_EMPLOYED' AS "column", 365243::BIGINT AS sentinel, count(*) FILTER (WHERE DAYS_EMPLOYED = 365243) AS replaced FROM application_train
