WITH newest AS (
    FROM factor_tables WHERE model_name IN ('frequency', 'severity')
    QUALIFY model_version = max(model_version) OVER (PARTITION BY model_name)
), shared AS (
    SELECT feature, factor_level, product(relativity) AS combined FROM newest
    WHERE feature IN ('area_band', 'driver_age', 'vehicle_group', 'ncd_years', 'conviction_points')
    GROUP BY ALL HAVING count(*) = 2
), levels AS (
    FROM (SELECT exposure_years, area_band::VARCHAR AS area_band, driver_age::VARCHAR AS driver_age,
                 vehicle_group::VARCHAR AS vehicle_group, ncd_years::VARCHAR AS ncd_years,
                 conviction_points::VARCHAR AS conviction_points
          FROM motor_policies WHERE exposure_years > 0)
    UNPIVOT INCLUDE NULLS (factor_level FOR feature IN (
        area_band, driver_age, vehicle_group, ncd_years, conviction_points))
), weighted AS (
    SELECT feature, factor_level, combined, coalesce(sum(exposure_years), 0) AS exposure
    FROM shared LEFT JOIN levels USING (feature, factor_level) GROUP BY ALL
)
SELECT *, combined * sum(exposure) OVER own / nullif(sum(exposure * combined) OVER own, 0) AS rebased_to_mean,
       combined / first(combined) OVER (own ORDER BY round(exposure, 9) DESC, factor_level) AS rebased_to_level
FROM weighted WINDOW own AS (PARTITION BY feature)
