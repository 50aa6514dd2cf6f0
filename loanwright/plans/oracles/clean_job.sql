-- The stored cleaned table: the training applications with the sentinel set to NULL.
SELECT * REPLACE (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED) FROM application_train
