-- Finished runs, failures and failure share per job over four months.
WITH u AS (${UNIFY_RUNS})
SELECT job_name, count(*) AS runs,
       sum(CASE WHEN lower(execution_status) IN ('notok', 'ended not ok') THEN 1 ELSE 0 END) AS failed,
       sum(CASE WHEN lower(execution_status) IN ('notok', 'ended not ok') THEN 1 ELSE 0 END)::DOUBLE / count(*) AS failure_rate
FROM u
WHERE substr(start_time, 1, 6) IN (${PERIODS})
  AND coalesce(lower(execution_status) NOT IN ('executing', 'wait condition'), true)
GROUP BY 1
