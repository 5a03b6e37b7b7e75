"""Brute-force DuckDB SQL reference implementations of the exact queries, for tests on small tables."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_CASE = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+')"

CONTAMINATION = f"""
WITH items AS (
    SELECT CAST(item_id AS varchar) AS item, {_ALPHANUMERIC_WORDS} AS words FROM benchmark
), windows AS (
    SELECT item, least(len(words), 10) AS size,
        unnest([array_to_string(words[at_word:at_word + 9], ' ') FOR at_word IN range(1, greatest(len(words) - 8, 2))])
            AS passage
    FROM items WHERE len(words) > 0
), texts AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), stretches AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS first_word,
        unnest([array_to_string(words[at_word:at_word + size - 1], ' ') FOR at_word IN range(1, len(words) - size + 2)])
            AS passage
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hit_words AS (
    SELECT doc_id, item, unnest(range(first_word, first_word + size)) AS word
    FROM stretches JOIN windows USING (size, passage)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

_REACHABILITY_CTE = """reached(id, other) AS (
    SELECT id, other FROM links
    UNION SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
), components AS (
    SELECT id, min(other) AS component FROM reached GROUP BY id
)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS id, {_SPACED_WORDS} AS words FROM documents
), shingles AS (
    SELECT DISTINCT id,
        unnest([array_to_string(words[at_word:at_word + 4], ' ') FOR at_word IN range(1, greatest(len(words) - 3, 2))])
            AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT id, count(*) AS size FROM shingles GROUP BY id
), pairs AS (
    SELECT a.id, b.id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT pairs.id, other FROM pairs JOIN sizes a ON a.id = pairs.id JOIN sizes b ON b.id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), {_REACHABILITY_CTE}
SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, coalesce(component, id) AS component_id,
    coalesce(component, id) = id AS kept
FROM texts LEFT JOIN sizes USING (id) LEFT JOIN components USING (id)
"""

VECTOR_GROUPS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id AS id, CAST(embedding AS double[]) AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), degrees AS (
    SELECT id, count(*) AS n_links FROM links GROUP BY id
), {_REACHABILITY_CTE}
SELECT id AS vec_id, coalesce(n_links, 0) AS n_links, coalesce(component, id) AS component_id,
    coalesce(component, id) = id AS kept
FROM (SELECT vec_id AS id FROM embeddings) LEFT JOIN degrees USING (id) LEFT JOIN components USING (id)
"""
