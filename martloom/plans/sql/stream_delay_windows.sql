-- with: build_transit_departures
SELECT time_bucket(INTERVAL 15 MINUTE, scheduled) - to_minutes(back) AS window_start,
       transport_mode, count(*) AS departures, count(*) FILTER (is_delayed) AS delayed,
       avg(delay_minutes) AS avg_delay_minutes
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM build_transit_departures)
GROUP BY ALL
