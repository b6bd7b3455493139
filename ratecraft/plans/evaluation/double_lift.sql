WITH scored AS (
    SELECT *, challenger_freq / freq_pred AS ratio
    FROM predictions JOIN motor_policies USING (policy_id)
    WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)
      AND exposure_years > 0
      AND freq_pred > 0 AND isfinite(freq_pred)
      AND challenger_freq > 0 AND isfinite(challenger_freq)
), ranked AS (
    SELECT *, (rank() OVER by_ratio + count(*) OVER by_ratio) / 2 AS mid_rank, count(*) OVER () AS n
    FROM scored WINDOW by_ratio AS (ORDER BY ratio)
)
SELECT least(9, floor(10 * mid_rank / n))::INT + 1 AS decile, count(*) AS n_rows, sum(exposure_years) AS exposure,
       avg(ratio) AS mean_ratio, sum(claim_count) / exposure AS observed_rate,
       sum(freq_pred * exposure_years) / exposure AS champion_rate,
       sum(challenger_freq * exposure_years) / exposure AS challenger_rate
FROM ranked GROUP BY decile
