-- Catalog rows whose name has no run in either feed.
WITH u AS (${UNIFY_RUNS})
SELECT job_id, job_name, folder FROM job_catalog j
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.job_name = j.job_name)
