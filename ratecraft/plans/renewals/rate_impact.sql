WITH offers AS (
    SELECT DISTINCT *, round(100 * (offer_price / last_premium - 1), 8) AS change
    FROM renewal_offers WHERE last_premium > 0 AND offer_price > 0
)
SELECT grouping(channel) = 1 AS is_total, channel, count(*) AS n_offers, avg(change) AS mean_change_pct,
       avg(offer_price - last_premium) AS mean_change_amount, quantile_cont(change, 0.1) AS p10,
       quantile_cont(change, 0.5) AS p50, quantile_cont(change, 0.9) AS p90,
       count(*) FILTER (change > 10) AS n_above_10, count(*) FILTER (change > 20) AS n_above_20
FROM offers GROUP BY ROLLUP (channel) HAVING count(*) > 0
