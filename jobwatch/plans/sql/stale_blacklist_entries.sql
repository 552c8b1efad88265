-- Blacklisted names without a failed run this month, with their last failure day.
WITH u AS (${UNIFY_RUNS}),
f AS (SELECT lower(job_name) AS k, start_time FROM u WHERE lower(execution_status) IN ('notok', 'ended not ok')),
b AS (SELECT job_name, max(register_date) AS register_date FROM job_blacklist WHERE job_name IS NOT NULL GROUP BY 1)
SELECT b.job_name, b.register_date,
       (SELECT max(CASE WHEN regexp_full_match(substr(f.start_time, 1, 8), '[0-9]{8}')
                        THEN try_strptime(substr(f.start_time, 1, 8), '%Y%m%d')::DATE END)
        FROM f WHERE f.k = lower(b.job_name)) AS last_failure_day
FROM b
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.k = lower(b.job_name) AND starts_with(f.start_time, '${MONTH}'))
