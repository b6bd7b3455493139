WITH events AS (
    SELECT DISTINCT *, (event_time AT TIME ZONE 'UTC')::DATE AS event_date FROM risk_events WHERE event_time IS NOT NULL
), counted AS (
    SELECT model_name, event_date, (event_type = 'claim')::INT AS claims,
           if(event_type = 'claim', 0, exposure_years) AS years,
           if(event_type = 'claim', 0, freq_pred * exposure_years) AS predicted
    FROM events
    WHERE event_type = 'claim' OR (event_type = 'exposure' AND freq_pred > 0 AND exposure_years > 0)
), weeks AS (
    SELECT model_name, date_trunc('week', event_date)::DATE AS week_start, sum(claims)::BIGINT AS actual,
           sum(years) AS exposure, sum(predicted) AS expected
    FROM counted GROUP BY ALL
)
SELECT *, actual / nullif(expected, 0) AS ae_ratio, (actual - 1.96 * sqrt(actual)) / nullif(expected, 0) AS ci_lower,
       (actual + 1.96 * sqrt(actual)) / nullif(expected, 0) AS ci_upper,
       CASE WHEN ae_ratio BETWEEN 0.95 AND 1.05 THEN 'green' WHEN ae_ratio BETWEEN 0.80 AND 1.20 THEN 'amber'
            WHEN expected > 0 THEN 'red' END AS band
FROM weeks
