"""Brute-force reference queries in DuckDB SQL that define the expected output of selected corpus jobs."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR count(*) OVER ahead = 5
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles AS a
    JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    JOIN sizes AS x ON x.doc_id = a.doc_id
    JOIN sizes AS y ON y.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, x.n_shingles, y.n_shingles
    HAVING 100 * count(*) >= 80 * (x.n_shingles + y.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

BENCHMARK_LEAKS = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(regexp_replace(
        lower(text),
        '[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}]',
        ' \0 ',
        'g'
    ), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), places AS (
    SELECT doc_id, item_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, item_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR count(*) OVER ahead = 5
    UNION
    SELECT doc.doc_id, NULL, array_to_string(item.words, ' ')
    FROM texts AS doc, texts AS item
    WHERE doc.doc_id IS NOT NULL AND item.item_id IS NOT NULL AND len(item.words) BETWEEN 1 AND 4
      AND contains(' ' || array_to_string(doc.words, ' ') || ' ', ' ' || array_to_string(item.words, ' ') || ' ')
), items AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS size FROM shingles WHERE item_id IS NOT NULL
), found AS (
    SELECT doc_id, items.item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE doc_id IS NOT NULL
    GROUP BY doc_id, items.item_id, size
    HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(item_id) > 0 AS contaminated,
       coalesce(list(item_id ORDER BY item_id) FILTER (WHERE item_id IS NOT NULL), []) AS item_ids,
       coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN found USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_SEARCH = r"""
WITH terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), postings AS (
    SELECT doc_id, term, count(*) AS tf, CAST(sum(count(*)) OVER (PARTITION BY doc_id) AS BIGINT) AS n
    FROM terms
    WHERE doc_id IS NOT NULL
    GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, CAST(sum(tf) AS BIGINT) AS n_terms FROM postings
), weights AS (
    SELECT term, CAST(floor(1000 * ln(CAST(2 * n_docs + 2 AS DOUBLE) / (2 * count(*) + 1))) AS BIGINT) AS weight
    FROM postings, corpus
    GROUP BY term, n_docs
), scores AS (
    SELECT item_id, doc_id, CAST(
        sum(weight * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * n_docs) // n_terms)))) AS BIGINT
    ) AS score
    FROM (SELECT DISTINCT item_id, term FROM terms WHERE doc_id IS NULL)
    JOIN postings USING (term)
    JOIN weights USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
"""
