WITH scored AS (
    SELECT *, incurred / claim_count AS y
    FROM predictions JOIN motor_policies USING (policy_id)
    WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)
      AND claim_count > 0
      AND incurred > 0
      AND sev_pred > 0 AND isfinite(sev_pred)
)
SELECT model_name, accident_year, count(*) AS n_rows, sqrt(avg((y - sev_pred) ** 2)) AS rmse,
       avg(abs(y - sev_pred)) AS mae, avg(sev_pred) / avg(y) - 1 AS mean_bias,
       2 * sum(claim_count * ((y - sev_pred) / sev_pred - ln(y / sev_pred))) AS gamma_deviance
FROM scored GROUP BY ALL
