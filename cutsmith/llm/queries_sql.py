"""Independent DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS rest
    FROM documents
)
SELECT doc_id, first(doc_id) OVER equal AS keep_id, count(*) OVER (PARTITION BY rest) AS group_size,
    row_number() OVER equal = 1 AS kept, sha256(rest) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY rest ORDER BY n DESC, doc_id)
"""
