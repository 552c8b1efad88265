-- Failed runs, failing jobs and minutes per month, category and cadence.
WITH u AS (${UNIFY_RUNS})
SELECT substr(start_time, 1, 6) AS period,
       ${CATEGORY(sub_application, folder, job_name)} AS execution_category,
       ${FREQUENCY(folder)} AS frecuency,
       count(*) AS failed_runs, count(DISTINCT job_name) AS failed_jobs,
       CAST(sum(${MINUTES(start_time, end_time)}) AS DECIMAL(27,2)) AS total_minutes
FROM u
WHERE lower(execution_status) IN ('notok', 'ended not ok') AND substr(start_time, 1, 6) IN (${PERIODS})
GROUP BY 1, 2, 3
