-- Started active attempts two or more days old that history lacks.
SELECT a.job_name, a.order_id, a.order_date, a.start_time, a.execution_status
FROM active_runs a
WHERE a.start_time IS NOT NULL AND trim(a.start_time) <> ''
  AND substr(a.start_time, 1, 8) <= strftime(DATE '${AS_OF}' - INTERVAL 2 DAY, '%Y%m%d')
  AND NOT EXISTS (
    SELECT 1 FROM run_history h WHERE lower(h.job_name) = lower(a.job_name) AND lower(h.order_id) = lower(a.order_id)
      AND lower(h.order_date) = lower(a.order_date) AND lower(h.start_time) = lower(a.start_time))
