WITH book AS (
    FROM pricing_book
    WHERE technical_price > 0 AND expected_loss_cost > 0 AND current_premium > 0 AND p_demand > 0
      AND elasticity < 0 AND (NOT renewal_flag OR enbp > 0)
), prices AS (
    SELECT *, least(current_premium * (factor_permille / 1000) ** 5, if(renewal_flag, enbp, NULL)) AS price,
           p_demand * (price / technical_price) ** elasticity AS x,
           current_premium * p_demand * (current_premium / technical_price) ** elasticity AS volume_today
    FROM (SELECT *, unnest(generate_series(900, 1150))::INT AS factor_permille FROM book)
), moves AS (
    SELECT factor_permille, sum(expected_loss_cost * x) / sum(price * x) AS loss_ratio,
           sum(price * x) / sum(volume_today) AS volume_ratio, 5 * (factor_permille / 1000 - 1) ** 2 AS dislocation,
           loss_ratio <= 0.72 AND volume_ratio >= 0.97 AS feasible
    FROM prices GROUP BY factor_permille
)
SELECT *, feasible
          AND row_number() OVER (ORDER BY feasible DESC, abs(factor_permille - 1000), factor_permille) = 1 AS chosen
FROM moves
