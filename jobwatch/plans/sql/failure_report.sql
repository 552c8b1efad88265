-- Failed runs of the last four months with their seven lookups, every match kept.
WITH u AS (${UNIFY_RUNS}),
jj AS (${JOB_CONFIG_NAMES}),
fi AS (${LATEST_FOLDER_RESERVATION}),
r AS (
  SELECT * FROM u
  WHERE lower(execution_status) IN ('notok', 'ended not ok')
    AND substr(start_time, 1, 6) IN (${PERIODS})
)
SELECT substr(r.start_time, 1, 6) AS period,
  CASE WHEN ji.job_type IS NOT NULL THEN 'Reliability'
       WHEN fi.reservation_date IS NOT NULL THEN 'Proyectos'
       WHEN jt.json_name IS NOT NULL THEN 'Temporales'
       WHEN r.folder ILIKE '%03' OR r.folder ILIKE '%04' THEN 'APX'
       ELSE 'Otros' END AS execution_type,
  r.job_name,
  coalesce(jj.json_name, jt.json_name) AS json_name,
  r.folder,
  ${CATEGORY(r.sub_application, r.folder, r.job_name)} AS execution_category,
  r.application, r.sub_application, j.node_id, r.order_date, r.start_time, r.end_time,
  ${MINUTES(r.start_time, r.end_time)} AS execution_time,
  ${FREQUENCY(r.folder)} AS frecuency,
  coalesce(ji.scrum_team, jt.scrum_team, fi.scrum_team) AS scrum_team,
  coalesce(ji.responsible, jt.scrum_master, fi.responsible) AS scrum_master,
  r.execution_status,
  nullif(je.error_type, '') AS error_type,
  je.error_reason,
  CASE WHEN jb.register_date IS NULL THEN 'No' ELSE 'Si' END AS is_blacklisted,
  r.source_origin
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
