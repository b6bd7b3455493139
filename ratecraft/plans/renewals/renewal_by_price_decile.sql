WITH offers AS (
    SELECT DISTINCT * FROM renewal_offers WHERE renewed IS NOT NULL AND log_price_change IS NOT NULL
), cuts AS (
    SELECT quantile_cont(log_price_change, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) FROM offers
)
SELECT 1 + len([edge FOR edge IN edges IF edge <= log_price_change])::INT AS decile,
       count(*) AS n_offers, min(log_price_change) AS min_change, max(log_price_change) AS max_change,
       avg(log_price_change) AS mean_change, avg(renewed) AS renewal_rate
FROM (SELECT *, (FROM cuts) AS edges FROM offers) GROUP BY ALL
