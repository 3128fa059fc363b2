-- with: stg_transit_lines, build_transit_departures
SELECT line_id, any_value(catalog_mode) AS catalog_mode, count(journey_id) AS departures,
       count(*) FILTER (transport_mode <> catalog_mode) AS other_mode_departures,
       CASE WHEN count(listed) = 0 THEN 'not_in_catalog' WHEN count(journey_id) = 0 THEN 'never_seen'
            ELSE 'matched' END AS status
FROM build_transit_departures
FULL JOIN (
    SELECT line_id, transport_mode AS catalog_mode, true AS listed
    FROM stg_transit_lines
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY source, position) = 1
) USING (line_id)
WHERE line_id IS NOT NULL
GROUP BY line_id
