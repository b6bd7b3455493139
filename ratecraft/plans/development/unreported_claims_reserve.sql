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
    UNPIVOT (
        SELECT cohort, valued, date_diff('month', cohort, valued) AS age, sum(greatest(exposure_years, 0)) AS exposure,
               sum(claim_count)::DOUBLE AS claim_count, sum(incurred) AS incurred
        FROM snapshots GROUP BY ALL
    ) ON claim_count, incurred INTO NAME measure VALUE reported
), pairs AS (
    SELECT *, lead(reported) OVER (PARTITION BY measure, cohort ORDER BY age) AS later FROM triangle
), links AS (
    SELECT measure, age, sum(if(later IS NULL, 0, reported)) AS volume,
           if(volume > 0 AND sum(later) > 0, sum(later) / volume, 1) AS link
    FROM pairs GROUP BY measure, age
), scatters AS (
    SELECT measure, age, volume, link,
           sum(pow(later - link * reported, 2) / reported) FILTER (reported > 0)
               / nullif(count(later) FILTER (reported > 0) - 1, 0) AS scatter
    FROM pairs JOIN links USING (measure, age) GROUP BY ALL
), ladder AS (
    SELECT measure, age, volume, link, factor,
           coalesce(scatter, least(one_back * one_back / nullif(two_back, 0), one_back, two_back), 0) AS variance
    FROM (
        SELECT *, product(link) OVER (PARTITION BY measure ORDER BY age DESC) AS factor,
               lag(scatter, 1) OVER ages AS one_back, lag(scatter, 2) OVER ages AS two_back
        FROM scatters WINDOW ages AS (PARTITION BY measure ORDER BY age)
    )
), cohorts AS (
    SELECT *, unnest([year(cohort)::INT, NULL]) AS cohort_year
    FROM (
        SELECT measure, cohort, age, reported, reported * factor AS ultimate,
               sum(reported) OVER whole / sum(exposure / factor) OVER whole * exposure * (1 - 1 / factor) AS cape_cod
        FROM triangle JOIN ladder USING (measure, age)
        WHERE valued = (SELECT max(valued) FROM valuations) WINDOW whole AS (PARTITION BY measure)
    )
), errors AS (
    SELECT c.measure, cohort_year, variance / (link * link) * factor * sum(abs(ultimate)) AS process,
           variance / (link * link) * pow(sum(ultimate), 2) / volume AS estimation
    FROM cohorts c JOIN ladder l ON l.measure = c.measure AND l.age >= c.age
    WHERE volume > 0 GROUP BY c.measure, cohort_year, l.age, variance, link, factor, volume
)
SELECT measure, cohort_year, sum(reported) AS reported, sum(ultimate - reported) AS reserve,
       sum(cape_cod) AS cape_cod_reserve, sqrt(coalesce(sum(process), 0)) AS process_error,
       sqrt(coalesce(sum(estimation), 0)) AS estimation_error,
       sqrt(coalesce(sum(process + estimation), 0)) AS standard_error
FROM (FROM cohorts UNION ALL BY NAME FROM errors) GROUP BY measure, cohort_year
