WITH scored AS (
    SELECT *
    FROM predictions JOIN motor_policies USING (policy_id)
    WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)
      AND exposure_years > 0
      AND freq_pred > 0 AND isfinite(freq_pred)
      AND challenger_freq > 0 AND isfinite(challenger_freq)
), rivals AS (
    SELECT *, unnest([true, false]) AS is_champion, unnest([freq_pred, challenger_freq]) AS rate FROM scored
), ranked AS (
    SELECT *, rate * exposure_years AS mu, (rank() OVER by_rate + count(*) OVER by_rate) / 2 AS mid_rank
    FROM rivals WINDOW by_rate AS (PARTITION BY model_name, accident_year, is_champion ORDER BY rate)
), measures AS (
    SELECT model_name, accident_year, is_champion, count(*) AS n_rows, count(*) FILTER (claim_count > 0) AS n_claiming,
           2 * sum(claim_count * ln(greatest(claim_count, 1) / mu) - claim_count + mu) / sum(exposure_years) AS deviance,
           2 * (avg(mid_rank) FILTER (claim_count > 0) - (n_claiming + 1) / 2)
             / nullif(n_rows - n_claiming, 0) - 1 AS gini
    FROM ranked GROUP BY model_name, accident_year, is_champion
)
SELECT model_name, accident_year, n_rows, a.deviance AS champion_deviance, b.deviance AS challenger_deviance,
       a.gini AS champion_gini, b.gini AS challenger_gini, b.gini - a.gini AS gini_lift,
       CASE WHEN gini_lift >= 0.03 THEN 'promote' WHEN gini_lift > 0.01 THEN 'review'
            WHEN gini_lift <= 0.01 THEN 'keep' END AS decision
FROM measures a JOIN measures b USING (model_name, accident_year, n_rows)
WHERE a.is_champion AND NOT b.is_champion
