-- Overall and per-gender accuracy and false-positive rate, with gaps and flags.
WITH ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY ingested_at) AS rn FROM model_scores)
  WHERE rn = 1 AND PREDICTION IS NOT NULL),
app AS (SELECT DISTINCT SK_ID_CURR, TARGET, CODE_GENDER FROM application_train),
s AS (SELECT ev.*, app.TARGET, app.CODE_GENDER FROM ev JOIN app USING (SK_ID_CURR)),
g AS (SELECT CODE_GENDER AS "group", false AS is_overall, count(*) AS n, count(*) FILTER (WHERE PREDICTION = TARGET) AS correct, count(*) FILTER (WHERE TARGET = 0) AS negatives,
  count(*) FILTER (WHERE TARGET = 0 AND PREDICTION = 1) AS false_positives FROM s GROUP BY CODE_GENDER),
o AS (SELECT NULL::VARCHAR AS "group", true AS is_overall, sum(n) AS n, sum(correct) AS correct, sum(negatives) AS negatives, sum(false_positives) AS false_positives FROM g ),
m AS (SELECT *, correct::DOUBLE / n AS accuracy, CASE WHEN negatives = 0 THEN 0.0 ELSE false_positives::DOUBLE / negatives END AS false_positive_rate FROM (SELECT * FROM g UNION ALL BY NAME SELECT * FROM o)),
gaps AS (SELECT max(accuracy) - min(accuracy) AS accuracy_gap, max(false_positive_rate) - min(false_positive_rate) AS false_positive_rate_gap
         FROM m WHERE NOT is_overall AND "group" IS NOT NULL )
SELECT m."group", m.is_overall, CAST(m.n AS BIGINT) AS n, m.accuracy, m.false_positive_rate, gaps.accuracy_gap, gaps.false_positive_rate_gap,
  gaps.accuracy_gap > 0.05 AS accuracy_flag, gaps.false_positive_rate_gap > 0.05 AS false_positive_rate_flag
FROM m JOIN gaps ON true
