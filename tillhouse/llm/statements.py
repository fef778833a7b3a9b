"""Brute-force DuckDB SQL reference implementations used to test the corpus queries."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, unnest(list_transform(
        range(1, greatest(len(words) - 8, 2)), lambda place: words[place:place + 9])) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT id AS doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest(list_transform(
            range(1, len(words) - width + 2), lambda p: words[p:p + width - 1])) AS phrase
    FROM split, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hit_words AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item_id, unnest(range(place, place + width)) AS word
    FROM phrases JOIN windows USING (width, phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.doc_id IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
"""

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, if(len(words) = 0, 1, greatest(len(words) - 1, 2))),
        lambda place: array_to_string(words[place:place + 2], ' '))) AS shingles
    FROM split
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id AS one, other.doc_id AS other
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM sets
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets
JOIN (SELECT doc_id, min(member) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
