WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
), places AS (
    SELECT row_no, unnest(range(len(words))) AS place, unnest(words) AS a, unnest(words[2:]) AS b,
        unnest(words[3:]) AS c
    FROM split
), found AS (
    SELECT row_no, place,
        CASE
            WHEN a = 'cc' AND b = 'by' THEN 'cc-by'
            WHEN a = 'general' AND b = 'public' AND c = 'license' THEN 'gpl'
            WHEN a = 'all' AND b = 'rights' AND c = 'reserved' THEN 'reserved'
        END AS label
    FROM places
    WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (row_no)
GROUP BY row_no, doc_id, n_words
