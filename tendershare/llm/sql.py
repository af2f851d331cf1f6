"""DuckDB reference implementations of selected queries over a ``documents`` view. Suitable for small tables only."""

_TEXT = "coalesce(text, '')"
_LOWERED = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORD = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (PARTITION BY lowered ORDER BY doc_id DESC) = 1 AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
    texts AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD}) AS words FROM documents),
    sets AS (
        SELECT doc_id, list_distinct(
            [array_to_string(words[n:n + 2], ' ') FOR n IN range(1, 1 + greatest(len(words) - 2, sign(len(words))))]
        ) AS shingles
        FROM texts
    ),
    postings AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM sets
        UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
    )
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""

REPEATED_WORDS = f"""
WITH
    texts AS (SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD}) AS words FROM documents),
    places AS (
        SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word,
            unnest([array_to_string(words[n:n + 19], ' ') FOR n IN range(1, len(words) - 18)]) AS run
        FROM texts
    ),
    judged AS (
        SELECT *, run IS NOT NULL AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
        FROM places
    ),
    covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
    )
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
