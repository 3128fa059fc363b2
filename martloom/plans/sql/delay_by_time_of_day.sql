-- with: build_transit_departures
SELECT site_id, time_of_day, count(*) AS departures,
       count(*) FILTER (delay_minutes <= 2) AS on_time,
       count(*) FILTER (delay_minutes > 2 AND delay_minutes <= 5) AS slight_delay,
       count(*) FILTER (delay_minutes > 5) AS significant_delay,
       avg(delay_minutes) AS avg_delay_minutes
FROM build_transit_departures
GROUP BY ALL
