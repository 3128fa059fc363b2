-- with: build_transit_departures, next_departures
SELECT 'departures_by_mode' AS dataset, count(DISTINCT [transport_mode]) AS row_count,
       count(*) AS departures, count(*) FILTER (is_delayed) AS delayed
FROM build_transit_departures
UNION ALL
SELECT 'delay_by_line', count(DISTINCT [line_id]), count(*), count(*) FILTER (is_delayed)
FROM build_transit_departures
UNION ALL
SELECT 'line_frequency', count(DISTINCT [line_id, stop_point_id, direction_code]), count(*),
       count(*) FILTER (is_delayed)
FROM build_transit_departures WHERE line_id IS NOT NULL
UNION ALL
SELECT 'next_departures', count(*), count(*), count(*) FILTER (is_delayed)
FROM build_transit_departures SEMI JOIN next_departures USING (journey_id, stop_point_id, scheduled)
