WITH scored AS (
    SELECT *, incurred / exposure_years AS y, freq_pred * sev_pred AS point, abs(y - point) / point ** 0.75 AS score
    FROM predictions JOIN motor_policies USING (policy_id)
    WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)
      AND exposure_years > 0
      AND freq_pred > 0 AND isfinite(freq_pred)
      AND sev_pred > 0 AND isfinite(sev_pred)
      AND incurred >= 0
), calibration AS (
    SELECT coalesce(list(score ORDER BY score)[((count(*) + 1) * 90 + 99) // 100], 'inf') AS q
    FROM scored WHERE year(policy_start) = 2023
), later AS (
    SELECT date_trunc('month', policy_start)::DATE AS month_start, score, (FROM calibration) AS q
    FROM scored WHERE policy_start >= DATE '2024-01-01'
), latest AS (
    SELECT month_start, score FROM (SELECT DISTINCT month_start FROM later) JOIN scored ON policy_start < month_start
    QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY policy_start DESC, policy_id DESC) <= 2000
), recent AS (
    SELECT month_start, coalesce(list(score ORDER BY score)[((count(*) + 1) * 90 + 99) // 100], 'inf') AS fresh
    FROM latest GROUP BY month_start
)
SELECT month_start, count(*) AS n_rows, avg((score <= q)::INT) AS coverage, coverage < 0.85 AS needs_recalibration,
       coalesce(fresh, 'inf') AS recent_q, avg((score <= coalesce(fresh, 'inf'))::INT) AS recent_coverage
FROM later LEFT JOIN recent USING (month_start) GROUP BY month_start, fresh
