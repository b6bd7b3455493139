WITH events AS (
    SELECT DISTINCT *, event_time AT TIME ZONE 'UTC' AS happened, ingest_time AT TIME ZONE 'UTC' AS ingested
    FROM risk_events
    WHERE event_time <= ingest_time
      AND (event_type = 'claim' OR (event_type = 'exposure' AND freq_pred > 0 AND exposure_years > 0))
), judged AS (
    SELECT *, happened::DATE AS event_date, event_date + INTERVAL 8 DAY AS deadline, ingested >= deadline AS is_late
    FROM events
)
SELECT model_name, event_date, count(*) FILTER (NOT is_late AND event_type = 'claim') AS actual,
       coalesce(sum(freq_pred * exposure_years) FILTER (NOT is_late AND event_type = 'exposure'), 0) AS expected,
       actual / nullif(expected, 0) AS ae_ratio, count(*) FILTER (is_late) AS late_events,
       count(*) FILTER (is_late AND event_type = 'claim') AS late_claims
FROM judged WHERE deadline < (SELECT max(happened) FROM judged WHERE NOT is_late)
GROUP BY model_name, event_date
