-- Six features minus their per-gender mean shift, after exact-median filling.
WITH m AS (SELECT median(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS m_AMT_INCOME_TOTAL, median(CAST(AMT_CREDIT AS DOUBLE)) AS m_AMT_CREDIT, median(CAST(AMT_ANNUITY AS DOUBLE)) AS m_AMT_ANNUITY, median(CAST(EXT_SOURCE_2 AS DOUBLE)) AS m_EXT_SOURCE_2, median(CAST(EXT_SOURCE_3 AS DOUBLE)) AS m_EXT_SOURCE_3, median(CAST(DAYS_BIRTH AS DOUBLE)) AS m_DAYS_BIRTH FROM application_train),
f AS (SELECT SK_ID_CURR, TARGET, CODE_GENDER, coalesce(CAST(AMT_INCOME_TOTAL AS DOUBLE), m.m_AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL, coalesce(CAST(AMT_CREDIT AS DOUBLE), m.m_AMT_CREDIT) AS AMT_CREDIT, coalesce(CAST(AMT_ANNUITY AS DOUBLE), m.m_AMT_ANNUITY) AS AMT_ANNUITY, coalesce(CAST(EXT_SOURCE_2 AS DOUBLE), m.m_EXT_SOURCE_2) AS EXT_SOURCE_2, coalesce(CAST(EXT_SOURCE_3 AS DOUBLE), m.m_EXT_SOURCE_3) AS EXT_SOURCE_3, coalesce(CAST(DAYS_BIRTH AS DOUBLE), m.m_DAYS_BIRTH) AS DAYS_BIRTH FROM application_train, m),
g AS (SELECT CODE_GENDER, avg(AMT_INCOME_TOTAL) AS g_AMT_INCOME_TOTAL, avg(AMT_CREDIT) AS g_AMT_CREDIT, avg(AMT_ANNUITY) AS g_AMT_ANNUITY, avg(EXT_SOURCE_2) AS g_EXT_SOURCE_2, avg(EXT_SOURCE_3) AS g_EXT_SOURCE_3, avg(DAYS_BIRTH) AS g_DAYS_BIRTH FROM f GROUP BY CODE_GENDER),
o AS (SELECT avg(AMT_INCOME_TOTAL) AS o_AMT_INCOME_TOTAL, avg(AMT_CREDIT) AS o_AMT_CREDIT, avg(AMT_ANNUITY) AS o_AMT_ANNUITY, avg(EXT_SOURCE_2) AS o_EXT_SOURCE_2, avg(EXT_SOURCE_3) AS o_EXT_SOURCE_3, avg(DAYS_BIRTH) AS o_DAYS_BIRTH FROM f)
SELECT f.SK_ID_CURR, f.TARGET, f.AMT_INCOME_TOTAL - (g.g_AMT_INCOME_TOTAL - o.o_AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL, f.AMT_CREDIT - (g.g_AMT_CREDIT - o.o_AMT_CREDIT) AS AMT_CREDIT, f.AMT_ANNUITY - (g.g_AMT_ANNUITY - o.o_AMT_ANNUITY) AS AMT_ANNUITY, f.EXT_SOURCE_2 - (g.g_EXT_SOURCE_2 - o.o_EXT_SOURCE_2) AS EXT_SOURCE_2, f.EXT_SOURCE_3 - (g.g_EXT_SOURCE_3 - o.o_EXT_SOURCE_3) AS EXT_SOURCE_3, f.DAYS_BIRTH - (g.g_DAYS_BIRTH - o.o_DAYS_BIRTH) AS DAYS_BIRTH
FROM f JOIN g ON f.CODE_GENDER IS NOT DISTINCT FROM g.CODE_GENDER, o
