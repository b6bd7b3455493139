SELECT table_version, count(policy_id) AS n_rows, coalesce(sum(claim_count), 0)::BIGINT AS n_claims,
       coalesce(sum(exposure_years), 0) AS total_exposure,
       list_sort(list_distinct(list(DISTINCT accident_year))) AS accident_years,
       count(*) FILTER (exposure_years <= 0) AS bad_exposure, count(*) FILTER (incurred < 0) AS negative_incurred,
       count(policy_id) FILTER (area_band IS NULL) AS missing_area
FROM (VALUES (1), (2)) versions(table_version)
LEFT JOIN motor_policies ON table_version = 2 OR accident_year <= 2022
GROUP BY table_version
