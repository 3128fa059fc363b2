SELECT container, name, if(sent.store IS NULL, held.size, sent.size) AS size,
       CASE WHEN held.store IS NULL THEN 'created' WHEN sent.store IS NULL THEN 'kept'
            ELSE 'overwritten' END AS action
FROM (
    SELECT DISTINCT store, container, size,
           if(container = 'logs', regexp_replace(o.name, '\.log$', '_20260410_060000.log'), o.name)
               AS name
    FROM storage_objects AS o
    WHERE store = 'local' AND CASE container
        WHEN 'raw' THEN regexp_matches(o.name, '\.(csv|parquet|json)$')
        WHEN 'logs' THEN o.name LIKE '%.log'
        WHEN 'warehouse' THEN true END
) AS sent
FULL JOIN (SELECT DISTINCT * FROM storage_objects WHERE store = 'cloud') AS held
    USING (container, name)
