WITH scored AS (
    SELECT *
    FROM predictions JOIN motor_policies USING (policy_id)
    WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)
      AND exposure_years > 0
      AND freq_pred > 0 AND isfinite(freq_pred)
), months AS (
    SELECT last_day(make_date(2024, month, 1)) AS period_end, last_day(period_end - INTERVAL 13 MONTH) AS reference_date
    FROM generate_series(1, 12) numbers(month)
), periods AS (
    SELECT *, policy_start > reference_date AS is_current FROM scored JOIN months ON policy_start <= period_end
), ordered AS (
    SELECT model_name, period_end, list(freq_pred ORDER BY freq_pred) FILTER (NOT is_current) AS sorted,
           sum(exposure_years) FILTER (NOT is_current) AS all_before,
           sum(exposure_years) FILTER (is_current) AS all_now
    FROM periods GROUP BY ALL HAVING count(DISTINCT is_current) = 2
), cuts AS (
    -- Positions are whole tenths, so an edge that should equal a value does.
    SELECT * EXCLUDE sorted,
           [sorted[p // 10 + 1] + p % 10 / 10 * (sorted[(p + 9) // 10 + 1] - sorted[p // 10 + 1])
            FOR p IN [k * (len(sorted) - 1) FOR k IN range(1, 10)]] AS edges
    FROM ordered
), filled AS (
    SELECT model_name, period_end,
           1 + len([edge FOR edge IN edges IF edge <= freq_pred])::INT AS bin_no,
           sum(exposure_years / all_before) FILTER (NOT is_current) AS r,
           sum(exposure_years / all_now) FILTER (is_current) AS c
    FROM periods JOIN cuts USING (model_name, period_end) GROUP BY ALL
), bins AS (
    SELECT model_name, period_end, bin_no, coalesce(r, 0.0001) AS reference_share, coalesce(c, 0.0001) AS current_share,
           (current_share - reference_share) * ln(current_share / reference_share) AS contribution
    FROM (SELECT model_name, period_end, unnest(generate_series(1, 10))::INT AS bin_no FROM cuts)
    LEFT JOIN filled USING (model_name, period_end, bin_no)
), totals AS (
    SELECT model_name, period_end, reference_date, count(*) FILTER (NOT is_current) AS reference_n,
           count(*) FILTER (is_current) AS current_n, sum(claim_count) FILTER (is_current)::BIGINT AS actual_claims,
           sum(freq_pred * exposure_years) FILTER (is_current) AS expected_claims
    FROM periods GROUP BY ALL
)
SELECT totals.*, actual_claims / expected_claims AS ae_ratio, sum(contribution) AS score_psi
FROM totals JOIN bins USING (model_name, period_end) GROUP BY ALL
