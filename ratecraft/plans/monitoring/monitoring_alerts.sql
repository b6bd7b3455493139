WITH aged AS (
    SELECT *, max(run_date) OVER () - run_date AS days_ago FROM monitoring_log
)
SELECT DISTINCT run_id, model_name, run_date, period_end, recommendation, ae_ratio, score_psi,
       recommendation = 'REFIT' AND days_ago <= 3 AS urgent
FROM aged
WHERE days_ago <= 7 AND recommendation IN ('RECALIBRATE', 'REFIT', 'INVESTIGATE', 'MONITOR_CLOSELY')
