-- with: sightings
WITH served AS (SELECT DISTINCT site_id, line_id FROM sightings JOIN transit_sites USING (site_id))
SELECT DISTINCT a.site_id, b.site_id AS neighbour
FROM served AS a JOIN served AS b USING (line_id)
