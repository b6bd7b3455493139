WITH taken AS (
    FROM predictions
    WHERE prediction_date = (SELECT max(prediction_date) FROM predictions) AND freq_pred > 0 AND isfinite(freq_pred)
), evidence AS (
    SELECT model_name, nullif(sum(claim_count), 0) / sum(freq_pred * exposure_years) AS ratio
    FROM taken JOIN motor_policies USING (policy_id)
    WHERE exposure_years > 0 AND policy_start BETWEEN DATE '2023-12-01' AND DATE '2024-12-31' GROUP BY ALL
), in_force AS (
    SELECT model_name, last(recalibration_factor ORDER BY effective_from, recalibration_id) AS factor
    FROM recalibrations WHERE effective_from <= DATE '2024-12-31' GROUP BY ALL
)
SELECT policy_id, model_name, coalesce(factor, 1) AS previous_factor, coalesce(ratio, 1) AS new_factor,
       freq_pred * new_factor AS recalibrated_freq
FROM taken LEFT JOIN evidence USING (model_name) LEFT JOIN in_force USING (model_name)
