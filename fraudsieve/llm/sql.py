"""Reference implementations of the exact corpus queries in single-node SQL (DuckDB dialect).

The statements read the tables by name and deliberately ignore scalability, which makes them an independent check.
"""

import string

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORD = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATES = f"""
SELECT
    doc_id,
    max(doc_id) OVER same AS keep_id,
    count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept,
    sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED} AS lowered FROM documents)
WINDOW same AS (PARTITION BY lowered)
"""

REPEATED_PASSAGES = f"""
WITH
split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words FROM documents),
placed AS (
    SELECT
        doc_id,
        unnest(range(1, len(words) + 1)) AS place,
        unnest(words) AS word,
        unnest([array_to_string(words[start:start + 19], ' ') FOR start IN range(1, len(words) - 18)]) AS passage
    FROM split
),
judged AS (
    SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM placed
),
kept AS (
    SELECT doc_id, place, word
    FROM judged
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
)
SELECT
    doc_id,
    n_words,
    n_words - count(word) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN kept USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest([array_to_string(words[start:start + 4], ' ') FOR start IN range(1, greatest(len(words) - 3, 2))]) AS run
    FROM split
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(run) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (run) GROUP BY ALL),
links AS (
    SELECT a, b
    FROM shared JOIN sizes of_a ON of_a.doc_id = a JOIN sizes of_b ON of_b.doc_id = b
    WHERE 100 * n >= 75 * (of_a.size + of_b.size - n)
),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, size
"""

ARCHIVED_PAGES = """
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha256(payload) AS payload_digest,
    if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, first_id, NULL) AS refers_to
FROM (
    SELECT
        page_id,
        coalesce(html, '') AS payload,
        min(page_id) OVER (PARTITION BY payload) AS first_id,
        strlen(payload) >= 100 AND page_id > first_id AS revisits
    FROM pages
)
"""
