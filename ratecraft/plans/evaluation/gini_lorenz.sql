WITH scored AS (
    SELECT *, incurred / exposure_years AS loss
    FROM predictions JOIN motor_policies USING (policy_id)
    WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)
      AND exposure_years > 0
      AND freq_pred > 0 AND isfinite(freq_pred)
      AND sev_pred > 0 AND isfinite(sev_pred)
      AND incurred >= 0
), heights AS (
    -- Twice the curve's height half way along a row's step: the sums with and without the rows tied with it.
    SELECT *, sum(claim_count) OVER by_rate + coalesce(sum(claim_count) OVER below_rate, 0) AS claim_height,
           sum(loss) OVER by_premium + coalesce(sum(loss) OVER below_premium, 0) AS loss_height
    FROM scored
    WINDOW by_rate AS (PARTITION BY model_name, accident_year ORDER BY freq_pred),
           by_premium AS (PARTITION BY model_name, accident_year ORDER BY freq_pred * sev_pred),
           below_rate AS (by_rate RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
           below_premium AS (by_premium RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT model_name, accident_year, count(*) AS n_rows,
       1 - sum(exposure_years * claim_height) / nullif(sum(exposure_years) * sum(claim_count), 0) AS frequency_gini,
       1 - avg(loss_height) / nullif(sum(loss), 0) AS loss_gini
FROM heights GROUP BY ALL
