-- with: ingest_audit_table
SELECT table_name, loaded_at, file_name, row_count,
       lag(row_count) OVER (PARTITION BY table_name ORDER BY loaded_at, file_name, row_count)
           AS previous_rows,
       CASE WHEN row_count < 1 THEN 'below_minimum'
            WHEN 2 * row_count < previous_rows THEN 'drop'
            WHEN previous_rows > 0 AND row_count > 2 * previous_rows THEN 'jump' END AS flag
FROM ingest_audit_table
QUALIFY flag IS NOT NULL
