-- Runs of names missing from the job table, summarised per name.
WITH u AS (${UNIFY_RUNS})
SELECT job_name, count(*) AS n_runs,
       count(CASE WHEN lower(execution_status) IN ('notok', 'ended not ok') THEN 1 END) AS n_failed,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM u WHERE job_name NOT IN (SELECT job_name FROM job_catalog WHERE job_name IS NOT NULL)
GROUP BY 1
