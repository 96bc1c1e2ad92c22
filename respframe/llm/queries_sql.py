"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           [
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                   1 + ((('0x' || substr(digits, 1 + 10 * (i // 8), 10))::BIGINT >> (35 - 5 * (i % 8))) & 31)
               ]
               FOR i IN range(32)
           ],
           ''
       ) AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads
"""
