WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), placed AS (
    SELECT entry, bytes, unnest(generate_series(1, octet_length(bytes))) AS place FROM texts
), strings AS (
    SELECT entry, place, hex(bytes[place:place]) AS byte, md5_number(bytes[place:place + 399]) AS digest,
        place + 399 <= octet_length(bytes) AS is_whole
    FROM placed
), judged AS (
    SELECT entry, place, byte, is_whole AND count(*) OVER (PARTITION BY digest) > 1 AS repeats FROM strings
), marked AS (
    SELECT entry, place, byte, bool_or(repeats) OVER (along ROWS 399 PRECEDING) AS removed,
        bool_or(repeats) OVER (along ROWS BETWEEN 400 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged
    WINDOW along AS (PARTITION BY entry ORDER BY place)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN marked USING (entry)
GROUP BY entry, doc_id
