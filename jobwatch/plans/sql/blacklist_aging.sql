-- Days each listed job has been blacklisted, with project, cadence and category.
SELECT DISTINCT j.job_name, i.uuaa, j.folder, b.register_date,
  CASE WHEN j.folder ILIKE '%DIA%' THEN 'Diario' WHEN j.folder ILIKE '%MEN%' THEN 'Mensual' END AS frecuency,
  ${CATEGORY(j.sub_application, j.folder, j.job_name)} AS execution_category,
  i.project_name,
  CAST(DATE '${AS_OF}' - try_strptime(b.register_date, '%Y-%m-%d')::DATE AS INTEGER) AS days_in_blacklist
FROM job_blacklist b
JOIN job_catalog j ON lower(j.job_name) = lower(b.job_name)
JOIN blacklist_inventory i ON lower(i.job_name) = lower(b.job_name)
