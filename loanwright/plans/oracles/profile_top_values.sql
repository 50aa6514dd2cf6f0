-- The twenty most frequent values of every string training column, ranked.
WITH v AS (UNPIVOT (SELECT NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, OCCUPATION_TYPE, ORGANIZATION_TYPE FROM application_train) ON COLUMNS(*) INTO NAME "column" VALUE value),
c AS (SELECT "column", value, count(*) AS n FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS rk FROM c)
SELECT "column", CAST(rk AS INTEGER) AS rank, value, n AS count FROM r WHERE rk <= 20
