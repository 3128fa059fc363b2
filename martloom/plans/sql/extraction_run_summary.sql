-- with: attempts
SELECT CASE grouping(run_date, source) WHEN 0 THEN 'source' WHEN 1 THEN 'run' ELSE 'total' END
           AS level,
       run_date, source, count(*) FILTER (ok) AS succeeded, count(*) FILTER (NOT ok) AS failed
FROM (SELECT *, fetched_at::DATE AS run_date FROM attempts)
GROUP BY ROLLUP (run_date, source)
