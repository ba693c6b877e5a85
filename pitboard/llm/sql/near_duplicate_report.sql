WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT entry, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total FROM texts
), shingles AS (
    SELECT DISTINCT entry, concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS shingle FROM placed
    WINDOW along AS (PARTITION BY entry ORDER BY place)
    QUALIFY place <= greatest(total - 2, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY entry) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.entry, b.entry AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.entry, b.entry, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reach(entry, reached_id) AS (
    SELECT entry, doc_id FROM texts UNION SELECT other, reached_id FROM reach JOIN links USING (entry)
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE entry = texts.entry) AS n_shingles,
    (SELECT min(reached_id) FROM reach WHERE entry = texts.entry) AS component_id
FROM texts
