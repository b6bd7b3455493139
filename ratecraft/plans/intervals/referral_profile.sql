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
), widths AS (
    SELECT *, (high - low) / greatest(point, 0.000001) AS width FROM intervals
), segments AS (
    SELECT *, width > (SELECT quantile_cont(width, 0.9) FROM widths) AS referred FROM widths
)
SELECT CASE referred WHEN true THEN 'referred' WHEN false THEN 'not_referred' ELSE 'all' END AS segment,
       count(*) AS n_rows, avg(point) AS mean_point, avg(width) AS mean_width, avg(driver_age) AS mean_age,
       avg(vehicle_group) AS mean_vehicle_group, avg(ncd_years) AS mean_ncd_years, avg((score <= q)::INT) AS coverage
FROM segments GROUP BY ROLLUP (referred) HAVING count(*) > 0
