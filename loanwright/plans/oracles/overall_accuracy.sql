-- Events scored and the share predicted right.
WITH ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY ingested_at) AS rn FROM model_scores)
  WHERE rn = 1 AND PREDICTION IS NOT NULL),
app AS (SELECT DISTINCT SK_ID_CURR, TARGET, CODE_GENDER FROM application_train),
s AS (SELECT ev.*, app.TARGET, app.CODE_GENDER FROM ev JOIN app USING (SK_ID_CURR))
SELECT n, correct::DOUBLE / n AS accuracy FROM (SELECT count(*) AS n, count(*) FILTER (WHERE PREDICTION = TARGET) AS correct, count(*) FILTER (WHERE TARGET = 0) AS negatives,
  count(*) FILTER (WHERE TARGET = 0 AND PREDICTION = 1) AS false_positives FROM s)
