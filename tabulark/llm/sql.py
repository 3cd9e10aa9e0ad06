"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL."""

_CASE_FOLD_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

EXACT_DUPLICATE_GROUPS = f"""
WITH folded AS (SELECT doc_id, {_CASE_FOLD_SQL.format("coalesce(text, '')")} AS content FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM folded WINDOW copies AS (PARTITION BY content)
"""

ARCHIVED_PAYLOADS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * i + 1 : 5 * i + 5])::INT + 1] FOR i IN range(32)], ''
       ) AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads
"""

URL_PARTS_AND_RULES = f"""
WITH rules(host, path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
), parts AS (
    SELECT page_id, {_CASE_FOLD_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
GROUP BY ALL
"""
