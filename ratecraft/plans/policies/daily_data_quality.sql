WITH checks AS (
    SELECT accident_year, exposure_years <= 0 AS non_positive_exposure, incurred < 0 AS negative_incurred,
           area_band IS NULL AS missing_area, claim_count > 0 AND incurred / claim_count > 50000 AS extreme_severity,
           incurred > 0 AND claim_count = 0 AS cost_without_claims,
           claim_count > 0 AND incurred = 0 AS claims_without_cost
    FROM motor_policies
)
SELECT accident_year, check_name, count(*) AS n_rows, count(*) FILTER (failed) AS n_failed,
       100 * n_failed / n_rows AS pct_failed, pct_failed > 5 AS alert
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE accident_year) INTO NAME check_name VALUE failed)
GROUP BY accident_year, check_name
