-- Finished runs and failures by start hour and weekday (1 = Sunday) over four months.
WITH u AS (${UNIFY_RUNS}),
r AS (
  SELECT try_strptime(start_time, '%Y%m%d%H%M%S') AS ts,
         CASE WHEN lower(execution_status) IN ('notok', 'ended not ok') THEN 1 ELSE 0 END AS f
  FROM u
  WHERE substr(start_time, 1, 6) IN (${PERIODS})
    AND lower(execution_status) IN ('notok', 'ended not ok', 'ok', 'ended ok')
    AND regexp_full_match(start_time, '[0-9]{14}')
)
SELECT CAST(hour(ts) AS INTEGER) AS hour, CAST(dayofweek(ts) + 1 AS INTEGER) AS weekday, count(*) AS runs,
       sum(f) AS failed, sum(f)::DOUBLE / count(*) AS failure_rate
FROM r WHERE ts IS NOT NULL GROUP BY 1, 2
