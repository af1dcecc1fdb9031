"""DuckDB reference queries for the corpus query results that can be expressed in SQL."""

EXACT_DUPLICATES = """
WITH hashed AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, digest AS text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY digest)
"""

# Covers only the columns that are independent of the archive layout.
ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT DISTINCT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
                    sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END
              AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""
