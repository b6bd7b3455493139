WITH accepted AS (
    FROM (SELECT DISTINCT * FROM bordereaux)
    WHERE policy_id IS NOT NULL AND accident_year IS NOT NULL AND exposure_years IS NOT NULL
      AND claim_count IS NOT NULL AND incurred IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY batch_date, policy_id, accident_year) = 1
), timeline AS (
    SELECT *, row_number() OVER (PARTITION BY policy_id, accident_year ORDER BY batch_date NULLS FIRST) AS step
    FROM (FROM motor_policies UNION ALL BY NAME FROM accepted)
)
SELECT policy_id, accident_year, arg_max(exposure_years, step) AS exposure_years,
       arg_max(claim_count, step) AS claim_count, arg_max(incurred, step) AS incurred,
       first(area_band ORDER BY step) AS area_band, max(batch_date) AS last_batch_date
FROM timeline GROUP BY policy_id, accident_year
