-- with: build_transit_departures
SELECT line_id, count(*) AS departures, count(delay_minutes) AS measured,
       count(*) FILTER (is_delayed) AS delayed, avg(delay_minutes) AS avg_delay_minutes,
       median(delay_minutes) AS median_delay_minutes, max(delay_minutes) AS max_delay_minutes
FROM build_transit_departures
GROUP BY line_id
