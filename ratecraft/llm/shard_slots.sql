-- All columns but the text's CRC-32, which DuckDB cannot compute.
WITH sized AS (
    SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents
), cut AS (
    SELECT *, ((sum(size) OVER (ORDER BY doc_id) - size + size // 2) // ((sum(size) OVER () + 15) // 16))::INT AS shard
    FROM sized
)
SELECT doc_id, size, 'bytes' AS law, shard,
       row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot,
       NULL::INT AS grown_shard
FROM cut
