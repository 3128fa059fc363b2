-- with: site_links
WITH RECURSIVE hub AS (
    SELECT site_id FROM transit_sites LEFT JOIN departure_envelopes USING (site_id)
    GROUP BY site_id ORDER BY count(DISTINCT fetch_id) DESC, site_id LIMIT 1
), reach (site_id, rides) USING KEY (site_id) AS (
    SELECT site_id, 0::BIGINT FROM hub
    UNION ALL
    SELECT DISTINCT neighbour, rides + 1 FROM reach JOIN site_links USING (site_id)
    WHERE neighbour NOT IN (SELECT site_id FROM recurring.reach)
)
SELECT site_id, (SELECT site_id FROM hub) AS hub_site_id, rides
FROM transit_sites LEFT JOIN reach USING (site_id)
