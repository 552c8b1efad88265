-- Error-log rows that no unified run matches on name, order id and order date.
WITH u AS (${UNIFY_RUNS})
SELECT e.* FROM job_error e
WHERE NOT EXISTS (
  SELECT 1 FROM u WHERE lower(u.job_name) = lower(e.job_name) AND lower(u.order_id) = lower(e.order_id)
    AND lower(u.order_date) = lower(e.order_date)
)
