-- Runs and distinct jobs per start day and outcome class.
WITH u AS (${UNIFY_RUNS})
SELECT try_strptime(substr(start_time, 1, 8), '%Y%m%d')::DATE AS day,
       CASE WHEN lower(execution_status) IN ('notok', 'ended not ok') THEN 'failed'
            WHEN lower(execution_status) IN ('ok', 'ended ok') THEN 'ok' ELSE 'other' END AS outcome,
       count(*) AS runs, count(DISTINCT job_name) AS jobs
FROM u WHERE regexp_full_match(substr(start_time, 1, 8), '[0-9]{8}')
  AND try_strptime(substr(start_time, 1, 8), '%Y%m%d') IS NOT NULL
GROUP BY 1, 2
