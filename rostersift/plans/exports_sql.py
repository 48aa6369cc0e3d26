"""DuckDB reference SQL for the only export query that needs no CSV parsing."""

EXPORT_COLUMN_PROFILE = """
WITH cells AS (
    SELECT 'messages' AS table_name, *
    FROM (SELECT account_id, COLUMNS(* EXCLUDE account_id)::VARCHAR FROM messages)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE account_id)))
    UNION ALL
    SELECT 'contacts', *
    FROM (SELECT account_id, COLUMNS(* EXCLUDE account_id)::VARCHAR FROM contacts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE account_id))))
SELECT table_name, account_id, column_name,
       CASE column_name WHEN 'sent_at' THEN 'timestamp' WHEN 'connected_on' THEN 'date'
            ELSE 'string' END AS data_type,
       count(*) AS row_count, count(cell) AS non_null
FROM cells GROUP BY ALL"""
