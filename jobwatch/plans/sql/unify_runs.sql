-- Unified runs: every history row plus active rows whose attempt history lacks.
SELECT * FROM run_history
UNION ALL
SELECT a.* FROM active_runs a
WHERE NOT EXISTS (
  SELECT 1 FROM run_history h
  WHERE lower(h.job_name) = lower(a.job_name) AND lower(h.order_id) = lower(a.order_id)
    AND lower(h.order_date) = lower(a.order_date) AND lower(h.start_time) = lower(a.start_time)
)
