SELECT policy_id, unnest(generate_series(1, claim_count))::INT AS claim_no, accident_year, area_band, vehicle_group,
       incurred / claim_count AS claim_cost
FROM motor_policies WHERE claim_count > 0
