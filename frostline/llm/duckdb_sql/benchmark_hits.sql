-- Per document, the words that lie in a window of a benchmark item, and a digest of those items.
WITH items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
),
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
windows AS (
    SELECT DISTINCT item_id, size,
           unnest([array_to_string(words[i : i + size - 1], ' ')
                   FOR i IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM (SELECT *, least(len(words), 10) AS size FROM items WHERE len(words) > 0)
),
stretches AS (
    SELECT row_no, unnest(generate_series(1, len(words))) AS place,
           unnest([words[i : i + 9] FOR i IN generate_series(1, len(words))]) AS ahead
    FROM texts
),
phrases AS (
    SELECT row_no, place, array_to_string(ahead[:size], ' ') AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM stretches)
),
hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (
        SELECT row_no, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word_no
        FROM phrases JOIN windows USING (phrase)
    )
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
