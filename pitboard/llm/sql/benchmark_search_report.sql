WITH occurrences AS (
    SELECT is_item, place, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM (
        SELECT *, row_number() OVER () AS place
        FROM (
            SELECT false AS is_item, doc_id AS id, text FROM documents
            UNION ALL (SELECT DISTINCT true, item_id, text FROM benchmark)
        )
    )
),
counts AS MATERIALIZED (SELECT is_item, place, id, term, count(*) AS tf FROM occurrences GROUP BY ALL),
corpus AS (SELECT count(DISTINCT place) AS documents, sum(tf) AS terms FROM counts WHERE NOT is_item),
postings AS (
    SELECT
        place, id, term, tf,
        floor(1000 * ln((2 * documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
        100 - 90 + 90 * sum(tf) OVER (PARTITION BY place) * documents // terms AS relative_length
    FROM counts, corpus
    WHERE NOT is_item
),
scores AS (
    SELECT
        item.place AS item, item.id AS item_id, doc.id AS doc_id,
        sum(weight * (1000000000 * doc.tf // (1000 * doc.tf + 8 * relative_length)))::BIGINT AS score
    FROM counts item JOIN postings doc USING (term)
    WHERE item.is_item
    GROUP BY item.place, item.id, doc.place, doc.id
)
SELECT
    item_id, (row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
