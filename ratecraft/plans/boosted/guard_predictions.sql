WITH batches AS (
    SELECT prediction_date, quantile_cont(sev_pred, 0.01) FILTER (sev_pred > 0) AS fallback
    FROM predictions GROUP BY ALL HAVING count(*) FILTER (NOT isfinite(sev_pred)) = 0
)
SELECT prediction_date, policy_id, if(sev_pred <= 0, fallback, sev_pred) AS sev_clean,
       coalesce(sev_pred <= 0, false) AS replaced
FROM predictions JOIN batches USING (prediction_date)
