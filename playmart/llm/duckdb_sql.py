"""DuckDB reference queries that give tests expected results for operators expressible in SQL."""

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY squeezed) AS group_size, row_number() OVER ranked = 1 AS kept,
       sha256(squeezed) AS text_sha256
FROM texts WINDOW ranked AS (PARTITION BY squeezed ORDER BY size DESC, doc_id NULLS LAST)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(url, 'about:blank') AS url, coalesce(html, '') AS payload FROM pages
), ranked AS (
    SELECT *, first_value(page_id) OVER equal AS response,
           row_number() OVER equal > 1 AND strlen(payload) >= 1000 AS is_revisit
    FROM payloads WINDOW equal AS (PARTITION BY payload ORDER BY page_id DESC NULLS LAST, url DESC)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, response, NULL) AS refers_to, url
FROM ranked
"""
