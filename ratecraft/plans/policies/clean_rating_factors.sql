SELECT policy_id,
       if(round(sum(exposure_years) OVER (PARTITION BY coalesce(area_band, 'Unknown')), 6) < 50,
          'Other', coalesce(area_band, 'Unknown')) AS area_band,
       if(round(sum(exposure_years) OVER (PARTITION BY coalesce(region_code, 'Unknown')), 6) < 50,
          'Other', coalesce(region_code, 'Unknown')) AS region_code,
       if(round(sum(exposure_years) OVER (PARTITION BY coalesce(postcode_sector, 'Unknown')), 6) < 50,
          'Other', coalesce(postcode_sector, 'Unknown')) AS postcode_sector,
       coalesce(vehicle_group, trunc(avg(vehicle_group) OVER ())::INT) AS vehicle_group,
       vehicle_group IS NULL AS vehicle_group_missing,
       coalesce(annual_mileage, avg(annual_mileage) OVER ()) AS annual_mileage,
       annual_mileage IS NULL AS annual_mileage_missing
FROM motor_policies
