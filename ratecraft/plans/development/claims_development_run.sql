WITH accepted AS (
    FROM (SELECT DISTINCT * FROM bordereaux)
    WHERE policy_id IS NOT NULL AND accident_year IS NOT NULL AND exposure_years IS NOT NULL
      AND claim_count IS NOT NULL AND incurred IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY batch_date, policy_id, accident_year) = 1
), valuations AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(batch_date)) - INTERVAL 1 MONTH, max(batch_date)::TIMESTAMP, INTERVAL 1 MONTH
    ))::DATE AS valued
    FROM bordereaux
), snapshots AS (
    FROM (FROM motor_policies UNION ALL BY NAME FROM accepted)
    JOIN (SELECT policy_id, accident_year, date_trunc('month', policy_start)::DATE AS cohort FROM motor_policies)
        USING (policy_id, accident_year)
    JOIN valuations ON batch_date IS NULL OR batch_date <= last_day(valued)
    WHERE cohort IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY valued, policy_id ORDER BY batch_date DESC NULLS LAST) = 1
), triangle AS (
    SELECT cohort, valued, date_diff('month', cohort, valued)::INT AS age, sum(claim_count)::BIGINT AS claims,
           sum(incurred) AS incurred
    FROM snapshots GROUP BY ALL
), links AS (
    SELECT a.age, if(sum(a.claims) > 0 AND sum(b.claims) > 0, sum(b.claims) / sum(a.claims), 1) AS count_link,
           if(sum(a.incurred) > 0 AND sum(b.incurred) > 0, sum(b.incurred) / sum(a.incurred), 1) AS cost_link
    FROM triangle a JOIN triangle b ON b.cohort = a.cohort AND b.age = a.age + 1 GROUP BY a.age
), developed AS (
    SELECT cohort, triangle.age AS age_months, claims, incurred, coalesce(product(count_link), 1) AS count_factor,
           coalesce(product(cost_link), 1) AS cost_factor
    FROM triangle LEFT JOIN links ON links.age >= triangle.age
    WHERE valued = (SELECT max(valued) FROM valuations) GROUP BY ALL
), unsettled AS (
    SELECT max(age_months) AS oldest FROM developed WHERE round(count_factor, 9) > 1.05
)
SELECT *, claims * count_factor AS ultimate_claims, incurred * cost_factor AS ultimate_cost,
       (SELECT min(age_months) FROM developed JOIN unsettled ON oldest IS NULL OR age_months > oldest) AS gap_months
FROM developed
