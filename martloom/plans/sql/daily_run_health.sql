-- with: ingest_audit_table
SELECT logged_at::DATE AS run_date, count(row_count) AS loads,
       count(*) FILTER (row_count = 0) AS empty_loads,
       count(*) FILTER (starts_with(message, 'ERROR ')) AS errors,
       count(failed_models) AS builds, count(*) FILTER (failed_models > 0) AS failed_builds
FROM (
    SELECT loaded_at AS logged_at, row_count FROM ingest_audit_table
    UNION ALL BY NAME
    SELECT DISTINCT try_cast(part.t AS TIMESTAMP) AS logged_at, part.m AS message,
           try_cast(regexp_extract(part.m, '^BUILD finished models=\d+ failed=(\d{1,18})$', 1) AS BIGINT)
               AS failed_models
    FROM (
        SELECT regexp_extract(
            line,
            '(?s)^\[(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d{6})?)\] ((?:ERROR|BUILD) .*)',
            ['t', 'm']) AS part
        FROM run_log
    )
)
WHERE logged_at IS NOT NULL
GROUP BY ALL
