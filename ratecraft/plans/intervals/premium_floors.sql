WITH scored AS (
    SELECT *, incurred / exposure_years AS y, freq_pred * sev_pred AS point, abs(y - point) / point ** 0.75 AS score
    FROM predictions JOIN motor_policies USING (policy_id)
    WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)
      AND exposure_years > 0
      AND freq_pred > 0 AND isfinite(freq_pred)
      AND sev_pred > 0 AND isfinite(sev_pred)
      AND incurred >= 0
), calibration AS (
    SELECT coalesce(list(score ORDER BY score)[((count(*) + 1) * 80 + 99) // 100], 'inf') AS q80,
           coalesce(list(score ORDER BY score)[((count(*) + 1) * 90 + 99) // 100], 'inf') AS q90,
           coalesce(list(score ORDER BY score)[((count(*) + 1) * 95 + 99) // 100], 'inf') AS q95
    FROM scored WHERE accident_year = 2023
), reaches AS (
    SELECT policy_id, point, (SELECT q80 FROM calibration) * point ** 0.75 AS h80,
           (SELECT q90 FROM calibration) * point ** 0.75 AS h90, (SELECT q95 FROM calibration) * point ** 0.75 AS h95
    FROM scored WHERE accident_year = 2024
)
SELECT policy_id, point, greatest(point - h90, 0) AS lower_bound, point + h90 AS upper_bound,
       greatest(1.3 * point, 250) AS floor_conventional, point + h95 AS floor_conformal,
       greatest(1.5 * point, point + h80) AS floor_practical,
       floor_conformal > floor_conventional AS conventional_too_low
FROM reaches
