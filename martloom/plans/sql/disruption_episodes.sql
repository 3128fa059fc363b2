-- with: build_transit_departures
WITH marked AS (
    SELECT *, row_number() OVER along AS place,
           (lag(delay_minutes) OVER along > 5
            AND epoch(scheduled - lag(scheduled) OVER along) <= 3600) IS NOT TRUE AS starts
    FROM build_transit_departures
    WHERE line_id IS NOT NULL AND delay_minutes IS NOT NULL
    WINDOW along AS (PARTITION BY line_id ORDER BY scheduled, journey_id, stop_point_id)
), runs AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY line_id ORDER BY place) AS run
    FROM marked
    WHERE delay_minutes > 5
)
SELECT line_id, row_number() OVER (PARTITION BY line_id ORDER BY run) AS episode_no,
       min(scheduled) AS started_at, max(scheduled) AS ended_at, count(*) AS departures,
       count(DISTINCT stop_point_id) AS stop_points, max(delay_minutes) AS max_delay_minutes
FROM runs
GROUP BY line_id, run
HAVING count(*) >= 3
