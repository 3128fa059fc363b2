SELECT try_cast(part.t AS TIMESTAMP) AS loaded_at, part.f AS file_name, part.n AS table_name,
       try_cast(part.r AS BIGINT) AS row_count, count(*) AS copies
FROM (
    SELECT regexp_extract(
        line,
        '(?s)^\[(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d{6})?)\]'
            || ' INGESTED file=(.+) table=([^ ]+) rows=(\d{1,18})$',
        ['t', 'f', 'n', 'r']) AS part
    FROM run_log
)
WHERE loaded_at IS NOT NULL
GROUP BY ALL
