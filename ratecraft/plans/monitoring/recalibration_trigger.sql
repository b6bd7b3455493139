WITH final_runs AS (
    FROM monitoring_log
    QUALIFY row_number() OVER (PARTITION BY model_name, period_end ORDER BY run_date DESC, run_id DESC) = 1
), spells AS (
    SELECT *, coalesce(ae_ci_lower > 1 OR ae_ci_upper < 1, false) AS breach,
           count(*) FILTER (NOT breach) OVER (PARTITION BY model_name ORDER BY period_end) AS spell
    FROM final_runs
)
SELECT model_name, period_end,
       sum(breach::INT) OVER (PARTITION BY model_name, spell ORDER BY period_end)::INT AS breach_streak,
       CASE WHEN ae_ratio < 0.85 OR ae_ratio > 1.15 THEN 'RETRAIN'
            WHEN gini_p_value < 0.05 AND round(gini_ref - gini_cur, 8) >= 0.03 THEN 'RETRAIN'
            WHEN ae_ratio < 0.90 OR ae_ratio > 1.10 OR breach_streak >= 2 THEN 'RECALIBRATE'
            WHEN breach THEN 'WATCH' ELSE 'NO_ACTION' END AS action
FROM spells
