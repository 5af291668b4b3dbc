"""Brute-force DuckDB SQL reference implementations of :mod:`zonecast.llm.queries`, not intended to scale.

Queries named ``*_FIGURES`` omit the columns that depend on a model or on random sampling.
"""

import string

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _shingles_sql(width: int | str) -> str:
    positions = f"range(greatest(len(words) - {width} + 1, least(len(words), 1)))"
    return f"list_transform({positions}, lambda i: array_to_string(words[i + 1 : i + {width}], ' '))"


NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct({_shingles_sql(3)}) AS shingles, len(shingles) AS n_shingles
    FROM (
        SELECT doc_id, {_WORDS} AS words
        FROM (
            SELECT doc_id, translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS text
            FROM documents
        )
    )
), entries AS (
    SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM entries a JOIN entries b USING (shingle) WHERE a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY ALL) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY ALL) USING (doc_id)"""

BENCHMARK_LEAKS = rf"""
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT DISTINCT item_id, text FROM benchmark)
), sets AS (
    SELECT doc_id, item_id, list_distinct({_shingles_sql("width")}) AS shingles
    FROM worded JOIN (SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE item_id IS NOT NULL)
        ON width > 0 AND (item_id IS NULL OR width = least(len(words), 5))
), entries AS (
    SELECT doc_id, item_id, len(shingles) AS n_shingles, unnest(shingles) AS shingle FROM sets
)
SELECT d.doc_id, i.item_id, i.n_shingles, count(*) AS n_shared, count(*) / i.n_shingles AS containment
FROM entries d JOIN entries i USING (shingle) WHERE d.doc_id IS NOT NULL AND i.item_id IS NOT NULL
GROUP BY d.doc_id, i.item_id, i.n_shingles HAVING 100 * n_shared >= 80 * i.n_shingles"""

SOURCE_MIX_FIGURES = f"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len({_WORDS}) AS size FROM documents
), sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
        [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT CAST(0 AS DOUBLE) AS level
    UNION
    SELECT (sum(source_size) - sum(IF(weight * level > 3 * source_size, 3 * source_size, 0)))
        / sum(IF(weight * level > 3 * source_size, 0, weight))
    FROM sources, levels GROUP BY level
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""

QUALITY_VERDICTS_FIGURES = rf"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, unnest([i, i + 1, i + 2]) AS position
    FROM (
        FROM (SELECT doc_id, unnest(range(len(words) - 2)) AS i, unnest({_shingles_sql(3)}) AS shingle FROM worded)
        QUALIFY count(*) OVER (PARTITION BY doc_id, shingle) > 1
    )
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN (SELECT doc_id, count(DISTINCT position) AS covered FROM repeated GROUP BY ALL) USING (doc_id)"""
