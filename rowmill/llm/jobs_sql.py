"""Brute-force DuckDB SQL reference implementations of three corpus jobs."""

VECTOR_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), sizes AS (
    SELECT DISTINCT least(13, len(words)) AS size FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS content
    FROM texts, sizes WHERE NOT is_item OR size = least(13, len(words))
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.size)) AS position
    FROM windows doc JOIN windows item USING (content) WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT id, count(DISTINCT position) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item
"""

REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS content
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), starts AS (
    SELECT doc_id, word, position, content IS NOT NULL AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
