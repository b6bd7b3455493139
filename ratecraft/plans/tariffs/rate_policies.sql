WITH tariff AS (
    FROM factor_tables WHERE model_name = 'tariff' QUALIFY model_version = max(model_version) OVER ()
), levels AS (
    FROM (SELECT policy_id, postcode_sector, region_code::VARCHAR AS region_code, driver_age::VARCHAR AS driver_age,
                 vehicle_group::VARCHAR AS vehicle_group, ncd_years::VARCHAR AS ncd_years,
                 conviction_points::VARCHAR AS conviction_points
          FROM motor_policies)
    UNPIVOT INCLUDE NULLS (factor_level FOR feature IN (
        region_code, driver_age, vehicle_group, ncd_years, conviction_points))
), rated AS (
    SELECT policy_id, postcode_sector, count(*) FILTER (relativity IS NULL)::INT AS n_defaulted,
           product(coalesce(relativity, 1)) AS factor_product
    FROM levels LEFT JOIN tariff USING (feature, factor_level) GROUP BY ALL
)
SELECT policy_id, n_defaulted, factor_product, ln(if(current_factor > 0, current_factor, 1)) AS territory_log_offset,
       350 * factor_product * exp(territory_log_offset) AS annual_premium
FROM rated LEFT JOIN sectors USING (postcode_sector)
