"""DuckDB SQL equivalent of the only saved-page query that requires no HTML parsing."""

from rostersift.plans.shared_sql import HTTP_MESSAGE

HTTP_ERROR_REPORT = f"""
SELECT source, source_id, page_no, http_status, {HTTP_MESSAGE} AS message
FROM (SELECT 'attempt' AS source, seq AS source_id, 0 AS page_no, http_status, url FROM attempts
      UNION SELECT 'search', crawl_id, page_no, http_status, url FROM captures
      UNION SELECT 'profile', visit_id, 0, http_status, url FROM profile_pages)
WHERE http_status >= 400"""
