WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT true, item_id, text FROM benchmark
), counts AS MATERIALIZED (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), lengths AS (
    SELECT id, sum(tf) AS n FROM counts WHERE NOT is_item GROUP BY id
), norms AS (
    SELECT id, 75 + (25 * n * count(*) OVER ()) // sum(n) OVER () AS m FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts WHERE NOT is_item GROUP BY term
), scores AS (
    SELECT item.id AS item_id, doc.id AS doc_id,
        sum(item.tf * w * ((1000000000 * doc.tf) // (1000 * doc.tf + 12 * m)))::BIGINT AS score
    FROM counts item JOIN weights USING (term) JOIN counts doc USING (term) JOIN norms ON norms.id = doc.id
    WHERE item.is_item AND NOT doc.is_item
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
