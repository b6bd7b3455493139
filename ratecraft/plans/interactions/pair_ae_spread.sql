WITH scored AS (
    SELECT *
    FROM predictions JOIN motor_policies USING (policy_id)
    WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)
      AND exposure_years > 0
      AND freq_pred > 0 AND isfinite(freq_pred)
), banded AS (
    SELECT policy_id, claim_count, freq_pred * exposure_years AS expected, area_band, ncd_years::VARCHAR AS ncd_years,
           (conviction_points > 0)::VARCHAR AS convicted,
           list_sum([(driver_age >= cut)::INT FOR cut IN [22, 26, 35, 50, 70]])::VARCHAR AS age_band,
           list_sum([(vehicle_group >= cut)::INT FOR cut IN [11, 21, 31, 41]])::VARCHAR AS vehicle_band,
           list_sum([(annual_mileage >= cut)::INT FOR cut IN [8000, 15000, 25000]])::VARCHAR AS mileage_band
    FROM scored
), levels AS (
    UNPIVOT banded ON area_band, ncd_years, convicted, age_band, vehicle_band, mileage_band
    INTO NAME feature VALUE factor_level
), cells AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, sum(a.claim_count) / sum(a.expected) AS ratio
    FROM levels a JOIN levels b ON a.policy_id = b.policy_id AND a.feature < b.feature
    GROUP BY a.feature, b.feature, a.factor_level, b.factor_level HAVING sum(a.claim_count) >= 10
)
SELECT feature_a, feature_b, count(*) AS n_cells, min(ratio) AS min_ae, max(ratio) AS max_ae,
       max(ratio) - min(ratio) AS ae_spread
FROM cells GROUP BY ALL HAVING count(*) >= 2
