WITH final_runs AS (
    FROM monitoring_log
    QUALIFY row_number() OVER (PARTITION BY model_name, period_end ORDER BY run_date DESC, run_id DESC) = 1
)
SELECT run.model_name, period_end, recalibration_id, recommendation, ae_ratio, recalibration_factor, reason, applied_by
FROM final_runs run
LEFT JOIN recalibrations entry ON entry.model_name = run.model_name AND effective_from = period_end
WHERE recalibration_id IS NOT NULL OR recommendation <> 'NO_ACTION'
