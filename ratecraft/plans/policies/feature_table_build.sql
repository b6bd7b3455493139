SELECT policy_id, accident_year, region_code, 5 - ncd_years AS ncb_deficit,
       ceil(vehicle_group / 10)::INT AS vehicle_ord,
       CASE WHEN driver_age >= 66 THEN 72 WHEN driver_age >= 51 THEN 58 WHEN driver_age >= 36 THEN 43
            WHEN driver_age >= 26 THEN 30 WHEN driver_age >= 17 THEN 21 END::DOUBLE AS age_mid,
       1 + (annual_mileage >= 5000)::INT + (annual_mileage >= 10000)::INT
         + (annual_mileage >= 15000)::INT AS mileage_ord,
       ln(exposure_years) AS log_exposure, (age_mid = 21)::INT * (vehicle_ord >= 4)::INT AS young_high_vg
FROM motor_policies
WHERE exposure_years > 0 AND policy_status IN ('in-force', 'expired')
