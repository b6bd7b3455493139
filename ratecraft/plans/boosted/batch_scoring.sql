WITH accepted AS (
    SELECT *, row_number() OVER () AS row_no FROM bordereaux
    WHERE batch_date NOT IN (
        SELECT batch_date FROM bordereaux ANTI JOIN motor_policies USING (area_band) WHERE area_band IS NOT NULL)
), leaves AS (
    SELECT row_no, leaf_values[1 + coalesce(list_sum(list_transform(splits, lambda split, k: if(
               CASE split.feature
                   WHEN 'area_band' THEN area_band = split.category
                   WHEN 'ncd_years' THEN ncd_years > split.threshold
                   WHEN 'conviction_points' THEN conviction_points > split.threshold
                   WHEN 'vehicle_group' THEN vehicle_group > split.threshold
                   WHEN 'driver_age' THEN driver_age > split.threshold
                   WHEN 'annual_mileage' THEN annual_mileage > split.threshold
               END, 1 << (k - 1), 0))), 0)::INT] AS leaf_value
    FROM (SELECT *, unnest((SELECT list(boosted_trees) FROM boosted_trees), max_depth := 2) FROM accepted)
), rates AS (
    SELECT row_no, sum(leaf_value) AS log_rate FROM leaves GROUP BY ALL
)
SELECT batch_date, policy_id, accident_year, exp(coalesce(log_rate, 0)) AS freq_pred,
       freq_pred * if(exposure_years < 0.000001, 0.000001, exposure_years) AS expected_claims
FROM accepted LEFT JOIN rates USING (row_no)
