WITH events AS (
    SELECT DISTINCT *, (event_time AT TIME ZONE 'UTC')::DATE AS event_date FROM risk_events WHERE event_time IS NOT NULL
), stored AS (
    FROM predictions
    WHERE prediction_date = (SELECT max(prediction_date) FROM predictions) AND freq_pred > 0 AND isfinite(freq_pred)
), ordered AS (
    SELECT model_name, list(freq_pred ORDER BY freq_pred) AS sorted, count(*) AS n FROM stored GROUP BY ALL
), cuts AS (
    -- Positions are whole tenths, so an edge that should equal a value does.
    SELECT * EXCLUDE sorted,
           [sorted[p // 10 + 1] + p % 10 / 10 * (sorted[(p + 9) // 10 + 1] - sorted[p // 10 + 1])
            FOR p IN [k * (len(sorted) - 1) FOR k IN range(1, 10)]] AS edges
    FROM ordered
), frozen AS (
    SELECT model_name, 1 + len([edge FOR edge IN edges IF edge <= freq_pred])::INT AS bin_no,
           sum(1 / n) AS stored_share
    FROM stored JOIN cuts USING (model_name) GROUP BY ALL
), days AS (
    SELECT model_name, event_date, count(*) AS n_quotes, avg(freq_pred) AS mean_score,
           histogram(1 + len([edge FOR edge IN edges IF edge <= freq_pred])::INT) AS in_bin
    FROM events JOIN cuts USING (model_name) WHERE event_type = 'quote' AND freq_pred > 0 GROUP BY ALL
), shares AS (
    SELECT *, coalesce(stored_share, 0.0001) AS r, coalesce(in_bin[bin_no] / n_quotes, 0.0001) AS c
    FROM (SELECT *, unnest(generate_series(1, 10))::INT AS bin_no FROM days) LEFT JOIN frozen USING (model_name, bin_no)
)
SELECT model_name, event_date, n_quotes, mean_score, sum((c - r) * ln(c / r)) AS psi,
       CASE WHEN psi < 0.10 THEN 'green' WHEN psi < 0.25 THEN 'amber' ELSE 'red' END AS band
FROM shares GROUP BY model_name, event_date, n_quotes, mean_score
