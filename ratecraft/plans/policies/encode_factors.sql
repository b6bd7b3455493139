WITH used AS (
    FROM motor_policies
    WHERE exposure_years > 0 AND area_band IS NOT NULL AND region_code IS NOT NULL
      AND driver_age IS NOT NULL AND vehicle_group IS NOT NULL
), training AS (
    FROM used WHERE accident_year < (SELECT max(accident_year) FROM used)
), areas AS (
    SELECT area_band, 'area_band=' || area_band AS area FROM training
    GROUP BY ALL ORDER BY round(sum(exposure_years), 9) DESC, area_band OFFSET 1
), regions AS (
    SELECT region_code, 'region_code=' || region_code AS region FROM training
    GROUP BY ALL ORDER BY round(sum(exposure_years), 9) DESC, region_code OFFSET 1
), terms AS (
    SELECT policy_id,
           unnest([area, region, 'driver_age', 'vehicle_group', area || ':' || region, area || ':vehicle_group',
                   'driver_age:vehicle_group']) AS term,
           unnest([1, 1, driver_age, vehicle_group, 1, vehicle_group, driver_age::DOUBLE * vehicle_group]) AS term_value
    FROM used LEFT JOIN areas USING (area_band) LEFT JOIN regions USING (region_code)
)
FROM terms WHERE term IS NOT NULL AND term_value <> 0
