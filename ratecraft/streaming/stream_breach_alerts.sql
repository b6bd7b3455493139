WITH events AS (
    SELECT DISTINCT *, (event_time AT TIME ZONE 'UTC')::DATE AS event_date FROM risk_events WHERE event_time IS NOT NULL
), counted AS (
    SELECT model_name, event_date, (event_type = 'claim')::INT AS claims,
           if(event_type = 'claim', 0, exposure_years) AS years,
           if(event_type = 'claim', 0, freq_pred * exposure_years) AS predicted
    FROM events
    WHERE event_type = 'claim' OR (event_type = 'exposure' AND freq_pred > 0 AND exposure_years > 0)
), windows AS (
    SELECT model_name, window_end, sum(claims)::BIGINT AS actual, sum(predicted) AS expected
    FROM (SELECT *, event_date + unnest(range(7))::INT AS window_end FROM counted)
    GROUP BY ALL HAVING sum(predicted) > 0
), chances AS (
    SELECT *, [exp(k * ln(expected) - expected - lgamma(k + 1)) FOR k IN generate_series(0, actual)] AS masses
    FROM windows
)
SELECT * EXCLUDE masses, actual / expected AS ae_ratio, if(ae_ratio > 1, 'HIGH', 'LOW') AS direction
FROM chances WHERE list_sum(masses) < 0.025 OR 1 - list_sum(masses) + masses[-1] < 0.025
