-- Most frequent value of every string training column; ties go to the smallest value.
WITH v AS (UNPIVOT (SELECT NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, OCCUPATION_TYPE, ORGANIZATION_TYPE FROM application_train) ON COLUMNS(*) INTO NAME "column" VALUE value),
c AS (SELECT "column", value, count(*) AS n FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS rk FROM c),
l AS (SELECT * FROM (VALUES ('NAME_CONTRACT_TYPE', 0), ('CODE_GENDER', 1), ('FLAG_OWN_CAR', 2), ('FLAG_OWN_REALTY', 3), ('NAME_TYPE_SUITE', 4), ('NAME_INCOME_TYPE', 5), ('NAME_EDUCATION_TYPE', 6), ('NAME_FAMILY_STATUS', 7), ('OCCUPATION_TYPE', 8), ('ORGANIZATION_TYPE', 9)) l("column", pos))
SELECT l."column", r.value AS mode, r.n AS mode_count FROM l LEFT JOIN r ON r."column" = l."column" AND r.rk = 1 ORDER BY l.pos
