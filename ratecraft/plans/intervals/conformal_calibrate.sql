WITH scored AS (
    SELECT *, incurred / exposure_years AS y, freq_pred * sev_pred AS point, abs(y - point) / point ** 0.75 AS score
    FROM predictions JOIN motor_policies USING (policy_id)
    WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)
      AND exposure_years > 0
      AND freq_pred > 0 AND isfinite(freq_pred)
      AND sev_pred > 0 AND isfinite(sev_pred)
      AND incurred >= 0
), errors AS (
    SELECT accident_year, point, unnest(['raw', 'pearson', 'deviance']) AS score_name,
           unnest([abs(y - point), score, 2 * abs(sqrt(y) - sqrt(point)) / point ** 0.25]) AS error
    FROM scored
), targets AS (
    SELECT score_name, unnest([80, 90, 95]) AS target_pct
    FROM (VALUES ('raw'), ('pearson'), ('deviance')) names(score_name)
), calibration AS (
    SELECT score_name, target_pct, count(error) AS n_calibration,
           coalesce(list(error ORDER BY error)[((count(error) + 1) * target_pct + 99) // 100], 'inf') AS q
    FROM targets LEFT JOIN (FROM errors WHERE accident_year = 2023) USING (score_name) GROUP BY score_name, target_pct
)
SELECT score_name, target_pct, n_calibration, q, count(error) AS n_test, avg((error <= q)::INT) AS coverage,
       avg(CASE score_name
           WHEN 'raw' THEN point + q - greatest(point - q, 0)
           WHEN 'pearson' THEN point + q * point ** 0.75 - greatest(point - q * point ** 0.75, 0)
           ELSE (sqrt(point) + q * point ** 0.25 / 2) ** 2 - greatest(sqrt(point) - q * point ** 0.25 / 2, 0) ** 2
       END) AS mean_width
FROM calibration LEFT JOIN (FROM errors WHERE accident_year = 2024) USING (score_name) GROUP BY ALL
