WITH RECURSIVE timely AS (
    SELECT DISTINCT *, event_time AT TIME ZONE 'UTC' AS happened, happened::DATE AS event_date,
           event_date + INTERVAL 8 DAY AS deadline
    FROM risk_events
    WHERE event_time <= ingest_time AND ingest_time AT TIME ZONE 'UTC' < deadline
      AND (event_type = 'claim' OR (event_type = 'exposure' AND freq_pred > 0 AND exposure_years > 0))
), days AS (
    SELECT model_name, event_date, count(*) FILTER (event_type = 'claim') AS actual,
           sum(freq_pred * exposure_years) FILTER (event_type = 'exposure') AS expected,
           row_number() OVER (PARTITION BY model_name ORDER BY event_date) AS day_no
    FROM timely WHERE deadline < (SELECT max(happened) FROM timely)
    GROUP BY model_name, event_date HAVING expected > 0
), sums (model_name, day_no, high, low, high_since, low_since) AS (
    SELECT DISTINCT model_name, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, NULL::DATE, NULL::DATE FROM days
    UNION ALL
    SELECT days.model_name, days.day_no,
           greatest(high + actual * ln(1.25) - 0.25 * expected, 0), greatest(low + actual * ln(0.8) + 0.2 * expected, 0),
           if(high = 0, event_date, high_since), if(low = 0, event_date, low_since)
    FROM sums JOIN days ON days.model_name = sums.model_name AND days.day_no = sums.day_no + 1
)
SELECT model_name, event_date, actual, expected, high AS evidence_high, low AS evidence_low,
       CASE WHEN greatest(high, low) > ln(2000) THEN if(high >= low, 'HIGH', 'LOW') END AS alarm,
       CASE alarm WHEN 'HIGH' THEN high_since WHEN 'LOW' THEN low_since END AS alarm_since
FROM days JOIN sums USING (model_name, day_no)
