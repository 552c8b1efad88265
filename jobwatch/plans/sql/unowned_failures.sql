-- Failed runs without an owning team, per month and folder.
WITH rep AS (${FAILURE_REPORT})
SELECT period, folder, count(DISTINCT (job_name, order_date, start_time)) AS failed_runs,
       count(DISTINCT job_name) AS failed_jobs
FROM rep WHERE scrum_team IS NULL GROUP BY 1, 2
