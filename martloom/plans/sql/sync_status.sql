WITH here AS (
    SELECT name FROM storage_objects
    WHERE container = 'raw' AND store = 'local' AND regexp_matches(name, '\.(csv|parquet|json)$')
), there AS (
    SELECT name FROM storage_objects WHERE container = 'raw' AND store = 'cloud'
)
SELECT name, 'in_sync' AS status FROM (FROM here INTERSECT FROM there)
UNION ALL SELECT name, 'local_only' FROM (FROM here EXCEPT FROM there)
UNION ALL SELECT name, 'cloud_only' FROM (FROM there EXCEPT FROM here)
