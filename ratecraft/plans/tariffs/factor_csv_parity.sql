WITH lines AS (
    SELECT * EXCLUDE texts, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT * EXCLUDE csv_text, regexp_split_to_array(csv_text, '\r?\n') AS texts FROM vendor_factor_files)
), parsed AS (
    SELECT *, [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines WHERE line_no > 1
), vendor AS (
    SELECT file_name, model_name, model_version, fields[1] AS feature, fields[2] AS factor_level,
           arg_min(fields[3], line_no)::DOUBLE AS vendor_relativity
    FROM parsed WHERE regexp_full_match(fields[3], '\+?[0-9.]+') AND try_cast(fields[3] AS DOUBLE) > 0
    GROUP BY ALL
)
SELECT file_name, feature, factor_level, relativity AS our_relativity, vendor_relativity,
       abs(relativity / vendor_relativity - 1) AS rel_diff, rel_diff < 0.001 AS is_match
FROM vendor JOIN factor_tables USING (model_name, model_version, feature, factor_level)
