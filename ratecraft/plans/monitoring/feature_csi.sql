WITH scored AS (
    SELECT *, policy_start > DATE '2023-11-30' AS is_current
    FROM predictions JOIN motor_policies USING (policy_id)
    WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)
      AND exposure_years > 0
      AND freq_pred > 0 AND isfinite(freq_pred)
      AND policy_start <= DATE '2024-12-31'
), stacked AS (
    SELECT model_name, is_current,
           unnest(['area_band', 'region_code', 'driver_age', 'vehicle_age', 'vehicle_group', 'annual_mileage',
                   'ncd_years']) AS feature,
           unnest([area_band, region_code]) AS category,
           unnest([NULL, NULL, driver_age, vehicle_age, vehicle_group, annual_mileage, ncd_years]) AS x
    FROM scored
), ordered AS (
    SELECT model_name, feature, list(x ORDER BY x) FILTER (NOT is_current AND x IS NOT NULL) AS sorted,
           count(*) FILTER (NOT is_current) AS all_before, count(*) FILTER (is_current) AS all_now
    FROM stacked GROUP BY ALL HAVING count(DISTINCT is_current) = 2
), cuts AS (
    -- Positions are whole tenths, so an edge that should equal a value does.
    SELECT * EXCLUDE sorted,
           [sorted[p // 10 + 1] + p % 10 / 10 * (sorted[(p + 9) // 10 + 1] - sorted[p // 10 + 1])
            FOR p IN [k * (len(sorted) - 1) FOR k IN range(1, 10)]] AS edges
    FROM ordered
), bins AS (
    SELECT model_name, feature, category, x IS NULL AS missing,
           1 + len([edge FOR edge IN edges IF edge <= x])::INT AS bin_no,
           sum(1 / all_before) FILTER (NOT is_current) AS r, sum(1 / all_now) FILTER (is_current) AS c
    FROM stacked JOIN cuts USING (model_name, feature) GROUP BY ALL
)
SELECT model_name, feature,
       sum((coalesce(c, 0.0001) - coalesce(r, 0.0001)) * ln(coalesce(c, 0.0001) / coalesce(r, 0.0001))) AS csi,
       CASE WHEN csi < 0.10 THEN 'green' WHEN csi < 0.25 THEN 'amber' ELSE 'red' END AS band,
       list_sort(list_distinct(list(if(r IS NULL, category, NULL)))) AS new_levels,
       list_sort(list_distinct(list(if(c IS NULL, category, NULL)))) AS vanished_levels
FROM bins GROUP BY model_name, feature
