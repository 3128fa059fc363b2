-- with: site_links
WITH RECURSIVE reach (origin, site_id) AS (
    SELECT site_id, site_id FROM transit_sites
    UNION
    SELECT origin, neighbour FROM reach JOIN site_links USING (site_id) WHERE neighbour > origin
)
SELECT site_id, min(origin) AS network_id,
       count(*) OVER (PARTITION BY min(origin)) AS network_sites
FROM reach
GROUP BY site_id
