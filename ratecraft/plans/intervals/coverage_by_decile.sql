WITH scored AS (
    SELECT *, incurred / claim_count AS y
    FROM predictions JOIN motor_policies USING (policy_id)
    WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)
      AND claim_count > 0
      AND incurred > 0
      AND sev_pred > 0 AND isfinite(sev_pred)
), errors AS (
    SELECT accident_year, sev_pred, unnest(['raw', 'pearson']) AS score_name,
           unnest([abs(y - sev_pred), abs(y - sev_pred) / sev_pred]) AS score,
           (SELECT quantile_cont(sev_pred, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])
            FROM scored WHERE accident_year = 2024) AS edges
    FROM scored
), calibration AS (
    SELECT score_name, coalesce(list(score ORDER BY score)[((count(*) + 1) * 90 + 99) // 100], 'inf') AS q
    FROM errors WHERE accident_year = 2023 GROUP BY score_name
), deciles AS (
    SELECT score_name, 1 + len([edge FOR edge IN edges IF edge <= sev_pred])::INT AS decile,
           count(*) AS n_rows, avg((score <= coalesce(q, 'inf'))::INT) AS coverage
    FROM errors LEFT JOIN calibration USING (score_name) WHERE accident_year = 2024 GROUP BY ALL
)
SELECT *, sum(n_rows * coverage) OVER own / sum(n_rows) OVER own AS overall_coverage,
       round(max(coverage) OVER own - min(coverage) OVER own, 14) <= 0.10
       AND min(coverage) OVER own >= 0.85 AS gate_passed
FROM deciles WINDOW own AS (PARTITION BY score_name)
