WITH names AS (
    SELECT unnest(['exposure_years', 'claim_count', 'incurred', 'ncd_years', 'vehicle_group', 'driver_age',
                   'annual_mileage', 'conviction_points', 'vehicle_age', 'earned_premium']) AS column_name
), stacked AS (
    UNPIVOT motor_policies
    ON exposure_years, claim_count, incurred, ncd_years, vehicle_group, driver_age, annual_mileage,
       conviction_points, vehicle_age, earned_premium
    INTO NAME column_name VALUE x
)
SELECT column_name, count(x) AS n_values, (SELECT count(*) FROM motor_policies) - count(x) AS n_nulls,
       count(DISTINCT x) AS n_distinct, avg(x) AS mean_value, stddev_samp(x) AS sd, min(x) AS min_value,
       max(x) AS max_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75
FROM names LEFT JOIN stacked USING (column_name) GROUP BY column_name
