WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT entry, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total FROM texts
), passages AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY entry ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, (place + 49 <= total AND min(doc_id) OVER (PARTITION BY passage) < doc_id) IS TRUE AS repeats FROM passages
), marked AS (
    SELECT entry, place, word, bool_or(repeats) OVER (PARTITION BY entry ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (entry)
GROUP BY entry, doc_id
