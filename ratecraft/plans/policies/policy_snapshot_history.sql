WITH accepted AS (
    FROM (SELECT DISTINCT * FROM bordereaux)
    WHERE policy_id IS NOT NULL AND accident_year IS NOT NULL AND exposure_years IS NOT NULL
      AND claim_count IS NOT NULL AND incurred IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY batch_date, policy_id, accident_year) = 1
), timeline AS (
    SELECT *, row_number() OVER (PARTITION BY policy_id, accident_year ORDER BY batch_date NULLS FIRST) AS step
    FROM (FROM motor_policies UNION ALL BY NAME FROM accepted)
), versions AS (
    SELECT row_number() OVER (ORDER BY batch_date)::INT AS table_version, batch_date AS as_of
    FROM bordereaux GROUP BY batch_date
    UNION ALL SELECT 0, NULL
), snapshots AS (
    FROM versions JOIN timeline ON batch_date IS NULL OR batch_date <= as_of
    QUALIFY step = max(step) OVER (PARTITION BY table_version, policy_id, accident_year)
)
SELECT table_version, accident_year, as_of, count(*) AS n_rows, sum(exposure_years) AS exposure,
       sum(claim_count)::BIGINT AS claims, sum(incurred) AS incurred,
       count(*) FILTER (batch_date = as_of AND step = 1) AS n_inserted,
       count(*) FILTER (batch_date = as_of AND step > 1) AS n_updated
FROM snapshots GROUP BY ALL
