-- Per applicant: statistics of days paid after the due day, and of the late flag.
WITH p AS (SELECT SK_ID_CURR, CASE WHEN DAYS_ENTRY_PAYMENT IS NULL OR DAYS_INSTALMENT IS NULL THEN NULL ELSE greatest(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT, 0) END AS DAYS_LATE FROM installments_payments),
q AS (SELECT SK_ID_CURR, DAYS_LATE, CAST(CASE WHEN DAYS_LATE > 0 THEN 1 WHEN DAYS_LATE = 0 THEN 0 END AS INTEGER) AS IS_LATE FROM p)
SELECT SK_ID_CURR,
  avg(DAYS_LATE) AS INSTALLMENTS_DAYS_LATE_MEAN,
  coalesce(sum(DAYS_LATE), 0) AS INSTALLMENTS_DAYS_LATE_SUM,
  max(DAYS_LATE) AS INSTALLMENTS_DAYS_LATE_MAX,
  min(DAYS_LATE) AS INSTALLMENTS_DAYS_LATE_MIN,
  count(DAYS_LATE) AS INSTALLMENTS_DAYS_LATE_COUNT,
  avg(IS_LATE) AS INSTALLMENTS_IS_LATE_MEAN,
  coalesce(sum(IS_LATE), 0) AS INSTALLMENTS_IS_LATE_SUM,
  max(IS_LATE) AS INSTALLMENTS_IS_LATE_MAX,
  min(IS_LATE) AS INSTALLMENTS_IS_LATE_MIN,
  count(IS_LATE) AS INSTALLMENTS_IS_LATE_COUNT
FROM q
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
