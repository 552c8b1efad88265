-- One-hop dependency edges from in-conditions.
WITH p AS (
  SELECT job_id, CASE WHEN strpos(param_name, '-') > 0
                      THEN substr(param_name, 1, strpos(param_name, '-') - 1) ELSE '' END AS pred
  FROM job_params WHERE lower(param_type) = 'incondition'
)
SELECT f.job_id AS father_job_id, f.job_name AS father_job_name, f.folder AS father_job_folder,
       c.job_id AS child_job_id, c.job_name AS child_job_name, c.folder AS child_job_folder
FROM p JOIN job_catalog c ON p.job_id = c.job_id
LEFT JOIN job_catalog f ON lower(f.job_name) = lower(p.pred)
