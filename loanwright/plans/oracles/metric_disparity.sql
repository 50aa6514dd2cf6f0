-- Largest gap between gender groups per metric, flagged above 0.05.
WITH ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY ingested_at) AS rn FROM model_scores)
  WHERE rn = 1 AND PREDICTION IS NOT NULL),
app AS (SELECT DISTINCT SK_ID_CURR, TARGET, CODE_GENDER FROM application_train),
s AS (SELECT ev.*, app.TARGET, app.CODE_GENDER FROM ev JOIN app USING (SK_ID_CURR)),
g AS (SELECT correct::DOUBLE / n AS accuracy, CASE WHEN negatives = 0 THEN 0.0 ELSE false_positives::DOUBLE / negatives END AS false_positive_rate FROM (SELECT CODE_GENDER, count(*) AS n, count(*) FILTER (WHERE PREDICTION = TARGET) AS correct, count(*) FILTER (WHERE TARGET = 0) AS negatives,
  count(*) FILTER (WHERE TARGET = 0 AND PREDICTION = 1) AS false_positives FROM s GROUP BY CODE_GENDER) WHERE CODE_GENDER IS NOT NULL)
SELECT 'accuracy' AS metric, max(accuracy) AS max_value, min(accuracy) AS min_value, max(accuracy) - min(accuracy) AS gap, max(accuracy) - min(accuracy) > 0.05 AS flag FROM g
UNION ALL
SELECT 'false_positive_rate', max(false_positive_rate), min(false_positive_rate), max(false_positive_rate) - min(false_positive_rate), max(false_positive_rate) - min(false_positive_rate) > 0.05 FROM g
