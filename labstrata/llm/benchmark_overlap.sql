WITH items AS (
    SELECT
        item_id::VARCHAR AS item_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM benchmark
),
texts AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
),
patterns AS (
    SELECT
        item_id,
        size,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, least(len(words), 13) AS size FROM items WHERE len(words) > 0)
),
phrases AS (
    SELECT
        doc_id,
        size,
        place,
        string_agg(word, ' ') OVER (
            PARTITION BY doc_id, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING
        ) AS phrase
    FROM
        (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
        (SELECT DISTINCT size FROM patterns)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list(DISTINCT item_id) FILTER (item_id IS NOT NULL) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
        FROM phrases JOIN patterns USING (size, phrase)
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(ids), ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
