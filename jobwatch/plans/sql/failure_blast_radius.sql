-- Downstream and direct dependants of each job that failed on a day this month.
WITH u AS (${UNIFY_RUNS}),
c AS (${DEPENDENCY_CLOSURE}),
f AS (
  SELECT DISTINCT job_name, try_strptime(substr(start_time, 1, 8), '%Y%m%d')::DATE AS day FROM u
  WHERE lower(execution_status) IN ('notok', 'ended not ok') AND starts_with(start_time, '${MONTH}')
    AND regexp_full_match(substr(start_time, 1, 8), '[0-9]{8}')
)
SELECT f.job_name, f.day,
  (SELECT count(DISTINCT descendant) FROM c WHERE c.ancestor = f.job_name AND c.descendant <> f.job_name) AS downstream_jobs,
  (SELECT count(DISTINCT descendant) FROM c WHERE c.ancestor = f.job_name AND c.descendant <> f.job_name AND c.distance = 1) AS direct_children
FROM f WHERE f.day IS NOT NULL
