-- Failed report runs giving more than one report row, counted on the joined rows.
WITH u AS (${UNIFY_RUNS}),
jj AS (${JOB_CONFIG_NAMES}),
fi AS (${LATEST_FOLDER_RESERVATION}),
r AS (
  SELECT * FROM u
  WHERE lower(execution_status) IN ('notok', 'ended not ok') AND substr(start_time, 1, 6) IN (${PERIODS})
)
SELECT r.job_name, r.order_id, r.order_date, r.start_time, count(*) AS report_rows
FROM r
LEFT JOIN job_catalog j ON r.job_id = j.job_id
LEFT JOIN jj ON r.job_id = jj.job_id
LEFT JOIN job_inventory ji ON lower(r.job_name) = lower(ji.job_name)
LEFT JOIN job_error je ON lower(r.job_name) = lower(je.job_name)
  AND lower(r.order_id) = lower(je.order_id) AND lower(r.order_date) = lower(je.order_date)
LEFT JOIN job_blacklist jb ON lower(r.job_name) = lower(jb.job_name)
LEFT JOIN fi ON lower(r.folder) = lower(fi.folder)
LEFT JOIN job_temporary jt ON lower(r.job_name) = lower(jt.job_name)
  AND lower(substr(r.start_time, 1, 8)) = lower(jt.execution_date)
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
