SELECT later.model_name, later.model_version, later.feature, later.factor_level,
       earlier.model_version AS previous_version, earlier.relativity AS previous_relativity, later.relativity,
       100 * (later.relativity / earlier.relativity - 1) AS pct_change,
       CASE sign(pct_change) WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' ELSE 'SAME' END AS direction,
       abs(pct_change) > 5 AS flagged
FROM factor_tables later JOIN factor_tables earlier USING (model_name, feature, factor_level)
WHERE earlier.model_version = (
    SELECT max(model_version) FROM factor_tables
    WHERE model_name = later.model_name AND model_version < later.model_version)
