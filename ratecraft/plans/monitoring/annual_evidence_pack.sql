WITH final_runs AS (
    FROM monitoring_log
    QUALIFY row_number() OVER (PARTITION BY model_name, period_end ORDER BY run_date DESC, run_id DESC) = 1
), outcomes AS (
    SELECT model_name, year(period_end)::INT AS report_year, count(*) AS n_periods,
           count(*) FILTER (recommendation = 'NO_ACTION') AS n_no_action,
           count(*) FILTER (recommendation = 'MONITOR_CLOSELY') AS n_monitor_closely,
           count(*) FILTER (recommendation = 'RECALIBRATE') AS n_recalibrate,
           count(*) FILTER (recommendation = 'REFIT') AS n_refit,
           count(*) FILTER (recommendation = 'INVESTIGATE') AS n_investigate,
           min(ae_ratio) AS min_ae, max(ae_ratio) AS max_ae, max(score_psi) AS max_psi
    FROM final_runs GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM recalibrations
           WHERE model_name = outcomes.model_name AND year(effective_from) = report_year) AS n_recalibrations
FROM outcomes
