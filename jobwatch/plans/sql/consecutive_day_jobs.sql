-- Later day of each job's latest pair of adjacent run days this month (self-join form).
WITH u AS (${UNIFY_RUNS}),
d AS (
  SELECT DISTINCT job_name, try_strptime(substr(start_time, 1, 8), '%Y%m%d')::DATE AS day
  FROM u WHERE starts_with(start_time, '${MONTH}')
    AND regexp_full_match(substr(start_time, 1, 8), '[0-9]{8}')
)
SELECT a.job_name, max(b.day) AS start_time
FROM d a JOIN d b ON a.job_name = b.job_name AND b.day = a.day + 1
WHERE a.day IS NOT NULL
GROUP BY a.job_name
