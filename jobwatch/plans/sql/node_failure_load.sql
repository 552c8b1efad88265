-- Failed runs and distinct hosts per node group and month.
WITH u AS (${UNIFY_RUNS})
SELECT j.node_id, substr(u.start_time, 1, 6) AS period, count(*) AS failed_runs, count(DISTINCT u.host) AS hosts
FROM u LEFT JOIN job_catalog j ON u.job_id = j.job_id
WHERE lower(u.execution_status) IN ('notok', 'ended not ok')
GROUP BY 1, 2
