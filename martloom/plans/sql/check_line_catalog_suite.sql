-- with: stg_transit_lines
SELECT 'stg_transit_lines' AS model, *, failures = 0 AS passed
FROM (
    SELECT column_name, 'not_null' AS test, failures
    FROM (
        SELECT count(*) - count(COLUMNS(['line_id', 'designation', 'transport_mode'])) FROM stg_transit_lines
    ) UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transport_mode', 'accepted_values', count(DISTINCT transport_mode)
    FROM stg_transit_lines WHERE transport_mode NOT IN ('METRO', 'BUS', 'TRAIN', 'TRAM', 'FERRY')
    UNION ALL
    SELECT 'line_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_transit_lines GROUP BY source, line_id HAVING count(line_id) > 1)
)
