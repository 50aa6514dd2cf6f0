-- Accuracy and false-positive rate per Monday-started UTC week, overall and per gender.
WITH ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY ingested_at) AS rn FROM model_scores)
  WHERE rn = 1 AND PREDICTION IS NOT NULL),
app AS (SELECT DISTINCT SK_ID_CURR, TARGET, CODE_GENDER FROM application_train),
s AS (SELECT ev.*, app.TARGET, app.CODE_GENDER FROM ev JOIN app USING (SK_ID_CURR)),
w AS (SELECT *, date_trunc('week', scored_at AT TIME ZONE 'UTC') AS week_start FROM s),
g AS (SELECT week_start, CODE_GENDER AS "group", false AS is_overall, count(*) AS n, count(*) FILTER (WHERE PREDICTION = TARGET) AS correct, count(*) FILTER (WHERE TARGET = 0) AS negatives,
  count(*) FILTER (WHERE TARGET = 0 AND PREDICTION = 1) AS false_positives FROM w GROUP BY week_start, CODE_GENDER),
o AS (SELECT week_start, NULL::VARCHAR AS "group", true AS is_overall, count(*) AS n, count(*) FILTER (WHERE PREDICTION = TARGET) AS correct, count(*) FILTER (WHERE TARGET = 0) AS negatives,
  count(*) FILTER (WHERE TARGET = 0 AND PREDICTION = 1) AS false_positives FROM w GROUP BY week_start)
SELECT week_start, "group", is_overall, n, correct::DOUBLE / n AS accuracy, CASE WHEN negatives = 0 THEN 0.0 ELSE false_positives::DOUBLE / negatives END AS false_positive_rate FROM (SELECT * FROM g UNION ALL SELECT * FROM o)
