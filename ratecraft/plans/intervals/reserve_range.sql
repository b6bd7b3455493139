WITH scored AS (
    SELECT *, incurred / exposure_years AS y, freq_pred * sev_pred AS point, abs(y - point) / point ** 0.75 AS score
    FROM predictions JOIN motor_policies USING (policy_id)
    WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)
      AND exposure_years > 0
      AND freq_pred > 0 AND isfinite(freq_pred)
      AND sev_pred > 0 AND isfinite(sev_pred)
      AND incurred >= 0
), calibration AS (
    SELECT coalesce(list(score ORDER BY score)[((count(*) + 1) * 90 + 99) // 100], 'inf') AS q90
    FROM scored WHERE accident_year = 2023
), intervals AS (
    SELECT *, greatest(point - q * point ** 0.75, 0) AS low, point + q * point ** 0.75 AS high
    FROM (SELECT *, (FROM calibration) AS q FROM scored WHERE accident_year = 2024)
)
SELECT grouping(area_band) = 1 AS is_total, area_band, count(*) AS n_risks, sum(point) AS total_point,
       sum(low) AS dependent_lower, sum(high) AS dependent_upper,
       greatest(sum(point) - 1.645 * sqrt(sum(((high - low) / 3.29) ** 2)), 0) AS independent_lower,
       sum(point) + 1.645 * sqrt(sum(((high - low) / 3.29) ** 2)) AS independent_upper
FROM intervals GROUP BY ROLLUP (area_band) HAVING count(*) > 0
