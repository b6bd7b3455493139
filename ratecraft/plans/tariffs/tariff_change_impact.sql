WITH tariff AS (
    FROM factor_tables WHERE model_name = 'tariff'
), levels AS (
    FROM (SELECT policy_id, region_code AS region, region_code::VARCHAR AS region_code, driver_age::VARCHAR AS driver_age,
                 vehicle_group::VARCHAR AS vehicle_group, ncd_years::VARCHAR AS ncd_years,
                 conviction_points::VARCHAR AS conviction_points
          FROM motor_policies)
    UNPIVOT INCLUDE NULLS (factor_level FOR feature IN (
        region_code, driver_age, vehicle_group, ncd_years, conviction_points))
), premiums AS (
    SELECT policy_id, region, model_version, 350 * product(coalesce(relativity, 1)) AS premium
    FROM (SELECT *, unnest((SELECT list(DISTINCT model_version) FROM tariff)) AS model_version FROM levels)
    LEFT JOIN tariff USING (model_version, feature, factor_level) GROUP BY ALL
), changes AS (
    SELECT *, lag(premium) OVER (PARTITION BY policy_id ORDER BY model_version) AS previous,
           round(100 * (premium / previous - 1), 8) AS change
    FROM premiums
)
SELECT model_version, region AS region_code, count(*) AS n_policies, sum(previous) AS old_premium,
       sum(premium) AS new_premium, avg(change) AS mean_change, quantile_cont(change, 0.1) AS p10_change,
       quantile_cont(change, 0.5) AS median_change, quantile_cont(change, 0.9) AS p90_change,
       count(*) FILTER (change > 10) AS n_above_10, count(*) FILTER (change > 20) AS n_above_20
FROM changes WHERE previous IS NOT NULL GROUP BY ALL
