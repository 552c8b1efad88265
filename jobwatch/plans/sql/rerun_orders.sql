-- Orders with more than one attempt in history.
SELECT job_name, order_id, order_date, count(*) AS attempts, min(start_time) AS first_start,
       max(start_time) AS last_start, arg_max(execution_status, start_time) AS final_status
FROM run_history GROUP BY 1, 2, 3 HAVING count(*) >= 2
