-- The 50 documents with the highest BM25 score, in fixed point, for each benchmark item.
WITH occurrences AS MATERIALIZED (
    SELECT row_no, doc_id, term, count(*) AS tf
    FROM (
        SELECT row_no, doc_id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
        FROM (SELECT row_number() OVER () AS row_no, doc_id, text FROM documents)
    )
    GROUP BY ALL
),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
),
lengths AS (
    SELECT row_no, 50 + (50 * sum(tf) * count(*) OVER ()) // sum(sum(tf)) OVER () AS m
    FROM occurrences
    GROUP BY row_no
),
weights AS (
    SELECT term,
           floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2)
                           / (2 * count(*) + 1)))::BIGINT AS w
    FROM occurrences
    GROUP BY term
),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN occurrences USING (term) JOIN lengths USING (row_no)
    GROUP BY item_id, row_no, doc_id
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id
                           ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
