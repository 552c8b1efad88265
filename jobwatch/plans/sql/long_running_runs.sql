-- Runs longer than three times their job's median and than one minute.
WITH u AS (${UNIFY_RUNS}),
d AS (SELECT job_name, order_id, order_date, start_time, ${MINUTES(start_time, end_time)} AS execution_time FROM u),
r AS (
  SELECT job_name, execution_time, row_number() OVER (PARTITION BY job_name ORDER BY execution_time) AS rn,
         count(*) OVER (PARTITION BY job_name) AS n
  FROM d WHERE execution_time IS NOT NULL
), m AS (
  SELECT job_name, min(CASE WHEN rn * 100 >= n * 50 THEN execution_time END) AS job_median
  FROM r GROUP BY 1 HAVING max(n) >= 5
)
SELECT d.job_name, d.order_id, d.order_date, d.start_time, d.execution_time, m.job_median
FROM d JOIN m ON d.job_name = m.job_name
WHERE d.execution_time > 3 * m.job_median AND d.execution_time > 1.00
