"""DuckDB reference SQL for the corpus query results that can be expressed in SQL."""

_ASCII_LOWERCASE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD = r"'[^\x20\x09-\x0D]+'"
_DOCUMENTS = "SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS text FROM documents"

DEDUPLICATED_LINES = rf"""
WITH docs AS MATERIALIZED ({_DOCUMENTS}),
split AS (SELECT n, doc_id, string_split(text, chr(10)) AS parts FROM docs),
lines AS (SELECT n, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS i FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_ASCII_LOWERCASE_ARGS}) AS key
    FROM lines),
judged AS (
    SELECT *,
        length(key) >= 10 AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY key) AS goes
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY n, doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS MATERIALIZED ({_DOCUMENTS}),
split AS (SELECT n, doc_id, regexp_extract_all(translate(text, {_ASCII_LOWERCASE_ARGS}), {_WORD}) AS w FROM docs),
pairs AS (SELECT n, len(w) AS words, unnest(w) AS a, unnest(w[2:]) AS b FROM split),
shingles AS (
    SELECT DISTINCT n, concat_ws(' ', a, b) AS s FROM pairs WHERE b IS NOT NULL OR words = 1),
sized AS (SELECT n, s, count(*) OVER (PARTITION BY n) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT x.n AS a, y.n AS b FROM sized x JOIN sized y USING (s) GROUP BY x.n, y.n, x.size, y.size
    HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))),
reached AS (SELECT n, doc_id FROM docs UNION SELECT b, doc_id FROM reached JOIN links ON n = a)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.n = docs.n) AS n_shingles,
    first.id AS component_id,
    doc_id IS NOT DISTINCT FROM first.id AS kept
FROM docs JOIN (SELECT n, min(doc_id) AS id FROM reached GROUP BY n) AS first USING (n)
"""

# The `quality_verdicts` columns that do not require a language profile.
QUALITY_COUNTS = f"""
WITH docs AS MATERIALIZED ({_DOCUMENTS}),
split AS (
    SELECT *, regexp_extract_all(text, {_WORD}) AS w,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM docs),
windows AS (
    SELECT n, generate_subscripts(w, 1) AS i, unnest(w) AS a, unnest(w[2:]) AS b, unnest(w[3:]) AS c
    FROM split),
twins AS (SELECT n, i FROM windows WHERE c IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY n, a, b, c) > 1),
repeats AS (
    SELECT n, count(DISTINCT place) AS words
    FROM (SELECT n, unnest([i, i + 1, i + 2]) AS place FROM twins) GROUP BY n)
SELECT doc_id, len(w) AS n_words,
    coalesce(length(array_to_string(w, '')), 0) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (n)
"""
