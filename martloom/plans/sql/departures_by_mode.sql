-- with: build_transit_departures
SELECT transport_mode, count(*) AS departures, count(DISTINCT line_id) AS line_count,
       count(DISTINCT site_id) AS site_count, count(*) / sum(count(*)) OVER () AS share
FROM build_transit_departures
GROUP BY transport_mode
