-- with: current_records
SELECT source, position, id AS line_id, record ->> '$.designation' AS designation,
       record ->> '$.transport_mode' AS transport_mode,
       record ->> '$.group_of_lines' AS group_of_lines,
       if(transport_mode IN ('METRO', 'BUS', 'TRAIN', 'TRAM', 'FERRY'), transport_mode, 'OTHER')
           AS mode_category
FROM current_records
WHERE endpoint = 'lines'
