WITH texts AS (
    SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark
), words AS MATERIALIZED (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM texts
), bits AS (
    SELECT word, [get_bit(encode(word)::BIT, xor(place, 7)::INT)::BIGINT FOR place IN range(8 * strlen(word))] AS bits
    FROM (SELECT DISTINCT word FROM words)
), checksums AS (
    -- CRC-32 bit by bit, the lowest bit of each byte first. 3988292384 is its polynomial.
    SELECT word, xor(4294967295, list_reduce(
        [4294967295] || bits, lambda crc, digit: xor(crc >> 1, (xor(crc, digit) & 1) * 3988292384)
    )) % 10000 AS bucket
    FROM bits
), features AS MATERIALIZED (
    SELECT doc_id, is_target, bucket FROM words JOIN checksums USING (word)
), counts AS (
    SELECT bucket, count_if(is_target)::DOUBLE AS t, count_if(NOT is_target)::DOUBLE AS s FROM features GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), scores AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           ('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT::DOUBLE AS draw,
           weight + floor(-1000 * ln(-ln((draw + 0.5) / 4294967296)))::BIGINT AS score
    FROM documents LEFT JOIN (features JOIN gains USING (bucket)) USING (doc_id) GROUP BY doc_id
), placed AS (
    SELECT *, row_number() OVER (ORDER BY n_features < 20, score DESC, doc_id) AS place,
           count(*) FILTER (n_features >= 20) OVER () // 10 AS n_drawn
    FROM scores
)
SELECT doc_id, n_features, weight, score, CASE WHEN place <= n_drawn THEN place END AS rank FROM placed
