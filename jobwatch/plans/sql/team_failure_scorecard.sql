-- Monthly failure load per owning team, counted on distinct runs.
WITH rep AS (${FAILURE_REPORT})
SELECT period, scrum_team,
       count(DISTINCT (job_name, order_date, start_time)) AS failed_runs,
       count(DISTINCT job_name) AS failed_jobs,
       count(DISTINCT CASE WHEN is_blacklisted = 'Si' THEN job_name END) AS blacklisted_jobs,
       list_sort(list(DISTINCT execution_type)) AS execution_types
FROM rep GROUP BY 1, 2
