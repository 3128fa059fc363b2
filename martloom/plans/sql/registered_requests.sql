-- Every endpoint of every registered API, enabled or not.
SELECT source, entry.name AS endpoint, base_url || entry.path AS url,
       coalesce(entry.method, 'GET') AS method,
       CASE auth_type WHEN 'bearer' THEN 'Authorization' WHEN 'api_key' THEN 'X-API-Key' END
           AS auth_header,
       enabled IS TRUE AS enabled
FROM (SELECT *, unnest(endpoints) AS entry FROM api_sources)
WHERE entry IS NOT NULL
