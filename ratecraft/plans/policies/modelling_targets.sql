SELECT policy_id, ln(greatest(exposure_years, 0.000001)) AS log_exposure, claim_count / exposure_years AS frequency,
       incurred / exposure_years AS pure_premium, incurred / nullif(claim_count, 0) AS severity,
       least(incurred, 1e5 * claim_count) AS incurred_capped, incurred_capped < incurred AS capped,
       (driver_age < 25)::INT * (vehicle_group > 35)::INT AS young_high_group,
       (ncd_years >= 3)::INT * (conviction_points > 0)::INT AS ncd3_convicted
FROM motor_policies WHERE exposure_years > 0
