SELECT container, name, here.size AS local_size, there.size AS cloud_size,
       CASE WHEN here.store IS NULL AND there.store IS NULL THEN 'NOT FOUND'
            WHEN there.store IS NULL THEN 'LOCAL ONLY'
            WHEN here.store IS NULL THEN 'CLOUD ONLY'
            WHEN here.size IS NULL OR there.size IS NULL THEN 'UNKNOWN'
            WHEN here.size = there.size THEN 'MATCH' ELSE 'DIFFER' END AS status
FROM (
    SELECT container, name FROM storage_objects
    UNION SELECT 'raw', folder || '/' || file_name FROM landing_files
)
LEFT JOIN (SELECT DISTINCT * FROM storage_objects WHERE store = 'local') AS here
    USING (container, name)
LEFT JOIN (SELECT DISTINCT * FROM storage_objects WHERE store = 'cloud') AS there
    USING (container, name)
