-- Largest difference of value shares per shared string column, training versus to-score.
WITH a AS (UNPIVOT (SELECT NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, OCCUPATION_TYPE, ORGANIZATION_TYPE FROM application_train) ON COLUMNS(*) INTO NAME "column" VALUE value),
b AS (UNPIVOT (SELECT NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, OCCUPATION_TYPE, ORGANIZATION_TYPE FROM application_test) ON COLUMNS(*) INTO NAME "column" VALUE value),
ca AS (SELECT "column", value, count(*) AS k FROM a GROUP BY ALL),
cb AS (SELECT "column", value, count(*) AS k FROM b GROUP BY ALL),
pa AS (SELECT "column", value, k::DOUBLE / sum(k) OVER (PARTITION BY "column") AS p FROM ca),
pb AS (SELECT "column", value, k::DOUBLE / sum(k) OVER (PARTITION BY "column") AS q FROM cb),
d AS (SELECT coalesce(pa."column", pb."column") AS "column", max(abs(coalesce(p, 0) - coalesce(q, 0))) AS linf, count(p) AS np, count(q) AS nq
      FROM pa FULL JOIN pb ON pa."column" = pb."column" AND pa.value = pb.value GROUP BY 1),
l AS (SELECT * FROM (VALUES ('NAME_CONTRACT_TYPE', 0), ('CODE_GENDER', 1), ('FLAG_OWN_CAR', 2), ('FLAG_OWN_REALTY', 3), ('NAME_TYPE_SUITE', 4), ('NAME_INCOME_TYPE', 5), ('NAME_EDUCATION_TYPE', 6), ('NAME_FAMILY_STATUS', 7), ('OCCUPATION_TYPE', 8), ('ORGANIZATION_TYPE', 9)) l("column", pos))
SELECT l."column", CASE WHEN np > 0 AND nq > 0 THEN linf END AS linf_distance, CASE WHEN np > 0 AND nq > 0 THEN linf > 0.01 END AS flag
FROM l LEFT JOIN d USING ("column")
