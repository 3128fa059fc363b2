-- with: build_transit_departures
SELECT line_id, stop_point_id, direction_code, count(*) AS departures,
       count(*) FILTER (gap <= 60) AS gaps, avg(gap) FILTER (gap <= 60) AS avg_gap_minutes,
       max(gap) FILTER (gap <= 60) AS max_gap_minutes
FROM (
    SELECT *, epoch(scheduled - lag(scheduled) OVER service) / 60 AS gap
    FROM build_transit_departures
    WHERE line_id IS NOT NULL
    WINDOW service AS (PARTITION BY line_id, stop_point_id, direction_code ORDER BY scheduled)
)
GROUP BY ALL
