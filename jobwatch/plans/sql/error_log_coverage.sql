-- Failed runs per month and how many have an error-log note.
WITH u AS (${UNIFY_RUNS}),
f AS (
  SELECT * FROM u
  WHERE lower(execution_status) IN ('notok', 'ended not ok') AND substr(start_time, 1, 6) IN (${PERIODS})
)
SELECT substr(start_time, 1, 6) AS period, count(*) AS failed_runs,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM job_error e WHERE lower(e.job_name) = lower(f.job_name)
           AND lower(e.order_id) = lower(f.order_id) AND lower(e.order_date) = lower(f.order_date))) AS noted_runs,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM job_error e WHERE lower(e.job_name) = lower(f.job_name)
           AND lower(e.order_id) = lower(f.order_id) AND lower(e.order_date) = lower(f.order_date)))::DOUBLE / count(*) AS coverage
FROM f GROUP BY 1
