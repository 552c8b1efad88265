-- Duration profile per job with exact nearest-rank percentiles.
WITH u AS (${UNIFY_RUNS}),
d AS (SELECT job_name, ${MINUTES(start_time, end_time)} AS d FROM u),
r AS (
  SELECT job_name, d, row_number() OVER (PARTITION BY job_name ORDER BY d) AS rn,
         count(*) OVER (PARTITION BY job_name) AS n
  FROM d WHERE d IS NOT NULL
)
SELECT job_name, max(n) AS n, min(d) AS min_minutes, max(d) AS max_minutes, avg(d::DOUBLE) AS mean_minutes,
       min(CASE WHEN rn * 100 >= n * 50 THEN d END) AS p50,
       min(CASE WHEN rn * 100 >= n * 95 THEN d END) AS p95
FROM r GROUP BY 1
