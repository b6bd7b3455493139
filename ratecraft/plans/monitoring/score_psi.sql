WITH scored AS (
    SELECT *, policy_start > DATE '2023-11-30' AS is_current
    FROM predictions JOIN motor_policies USING (policy_id)
    WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)
      AND exposure_years > 0
      AND freq_pred > 0 AND isfinite(freq_pred)
      AND policy_start <= DATE '2024-12-31'
), ordered AS (
    SELECT model_name, list(freq_pred ORDER BY freq_pred) FILTER (NOT is_current) AS sorted,
           sum(exposure_years) FILTER (NOT is_current) AS all_before,
           sum(exposure_years) FILTER (is_current) AS all_now
    FROM scored GROUP BY ALL HAVING count(DISTINCT is_current) = 2
), cuts AS (
    -- Positions are whole tenths, so an edge that should equal a value does.
    SELECT * EXCLUDE sorted,
           [sorted[p // 10 + 1] + p % 10 / 10 * (sorted[(p + 9) // 10 + 1] - sorted[p // 10 + 1])
            FOR p IN [k * (len(sorted) - 1) FOR k IN range(1, 10)]] AS edges
    FROM ordered
), filled AS (
    SELECT model_name,
           1 + len([edge FOR edge IN edges IF edge <= freq_pred])::INT AS bin_no,
           sum(exposure_years / all_before) FILTER (NOT is_current) AS r,
           sum(exposure_years / all_now) FILTER (is_current) AS c
    FROM scored JOIN cuts USING (model_name) GROUP BY ALL
), bins AS (
    SELECT model_name, bin_no, coalesce(r, 0.0001) AS reference_share, coalesce(c, 0.0001) AS current_share,
           (current_share - reference_share) * ln(current_share / reference_share) AS contribution
    FROM (SELECT model_name, unnest(generate_series(1, 10))::INT AS bin_no FROM cuts)
    LEFT JOIN filled USING (model_name, bin_no)
)
SELECT *, sum(contribution) OVER (PARTITION BY model_name) AS psi,
       CASE WHEN psi < 0.10 THEN 'green' WHEN psi < 0.25 THEN 'amber' ELSE 'red' END AS band
FROM bins
