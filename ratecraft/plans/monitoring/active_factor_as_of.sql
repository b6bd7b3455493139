WITH dated AS (
    FROM predictions LEFT JOIN motor_policies USING (policy_id)
    WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)
)
SELECT policy_id, dated.model_name, effective_from, coalesce(entry.recalibration_factor, 1) AS recalibration_factor,
       freq_pred * coalesce(entry.recalibration_factor, 1) AS adjusted_freq
FROM dated LEFT JOIN recalibrations entry ON entry.model_name = dated.model_name AND effective_from <= policy_start
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY effective_from DESC, recalibration_id DESC) = 1
