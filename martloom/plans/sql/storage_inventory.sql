SELECT store, container,
       coalesce(nullif(regexp_extract(lower(name), '\.(csv|parquet|json|log)$', 1), ''), 'other')
           AS file_type,
       count(*) AS objects, count(*) FILTER (size = 0) AS empty_objects,
       coalesce(sum(size), 0)::BIGINT AS total_bytes, max(modified) AS last_modified
FROM (SELECT DISTINCT * FROM storage_objects)
GROUP BY ALL
