WITH final_runs AS (
    FROM monitoring_log
    QUALIFY row_number() OVER (PARTITION BY model_name, period_end ORDER BY run_date DESC, run_id DESC) = 1
)
SELECT model_name, period_end, row_number() OVER (PARTITION BY model_name ORDER BY period_end DESC)::INT AS recency,
       ae_ratio, ae_ci_lower, ae_ci_upper, gini_cur, gini_p_value, recommendation
FROM final_runs QUALIFY recency <= 12
