WITH RECURSIVE rings AS (
    SELECT postcode_sector, unnest(CASE geometry->>'type'
               WHEN 'Polygon' THEN try_cast(geometry->'coordinates' AS DOUBLE[][][])
               WHEN 'MultiPolygon' THEN flatten(try_cast(geometry->'coordinates' AS DOUBLE[][][][])) END) AS ring
    FROM (SELECT postcode_sector, try_cast(boundary AS JSON) AS geometry FROM sectors)
), steps AS (
    SELECT postcode_sector, unnest(ring) AS here, unnest(ring[2:]) AS there FROM rings
), segments AS (
    FROM steps UNION SELECT postcode_sector, there, here FROM steps WHERE there IS NOT NULL
), touching AS (
    SELECT a.postcode_sector, b.postcode_sector AS neighbour,
           if(bool_or(a.there = b.there AND a.here <> a.there), 'edge', 'corner') AS link_type
    FROM segments a JOIN segments b ON a.here = b.here AND a.postcode_sector <> b.postcode_sector
    GROUP BY ALL
), reached(postcode_sector, origin) AS (
    SELECT postcode_sector, postcode_sector FROM sectors
    WHERE postcode_sector NOT IN (SELECT postcode_sector FROM touching WHERE neighbour < postcode_sector)
    UNION
    SELECT neighbour, origin FROM reached JOIN touching USING (postcode_sector) WHERE origin < neighbour
), parts AS (
    SELECT postcode_sector, min(origin) AS component FROM reached GROUP BY ALL
), degrees AS (
    SELECT postcode_sector, count(neighbour)::INT AS n_neighbours, component
    FROM parts LEFT JOIN touching USING (postcode_sector) GROUP BY ALL
)
SELECT *, count(*) OVER own AS component_size, (sum(n_neighbours) OVER own // 2)::BIGINT AS component_edges
FROM degrees WINDOW own AS (PARTITION BY component)
