WITH levels AS (
    SELECT *, unnest(generate_series(80, 120, 5))::INT AS price_pct FROM pricing_book
    WHERE technical_price > 0 AND expected_loss_cost > 0 AND p_demand > 0 AND p_demand < 1 AND elasticity < 0
), demands AS (
    SELECT *, technical_price * price_pct / 100 AS price, unnest(['log_linear', 'logistic']) AS demand_model,
           unnest([p_demand * (price_pct / 100) ** elasticity,
                   1 / (1 + (1 / p_demand - 1) * exp(elasticity * (1 - price_pct / 100) / (1 - p_demand)))]) AS x
    FROM levels
)
SELECT demand_model, price_pct, sum((price - expected_loss_cost) * x) AS profit, sum(price * x) AS gwp,
       sum(expected_loss_cost * x) / sum(price * x) AS loss_ratio, avg(x) FILTER (renewal_flag) AS retention
FROM demands GROUP BY ALL
