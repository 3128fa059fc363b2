-- with: build_transit_departures
SELECT from_site_id, site_id AS to_site_id, count(*) AS legs,
       avg(planned) AS avg_scheduled_minutes, avg(actual) AS avg_expected_minutes,
       max(added) AS max_added_delay_minutes
FROM (
    SELECT site_id, lag(site_id) OVER journey AS from_site_id,
           epoch(scheduled - lag(scheduled) OVER journey) / 60 AS planned,
           epoch(expected - lag(expected) OVER journey) / 60 AS actual,
           delay_minutes - lag(delay_minutes) OVER journey AS added
    FROM build_transit_departures
    WHERE delay_minutes IS NOT NULL
    WINDOW journey AS (PARTITION BY journey_id ORDER BY scheduled, stop_point_id)
)
WHERE from_site_id <> site_id
GROUP BY ALL
