-- The training applications with a seeded MD5 coin-flip prediction per applicant.
SELECT *, CAST(CASE WHEN substr(md5('42:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 1) >= '8' THEN 1 ELSE 0 END AS INTEGER) AS PREDICTION FROM application_train
