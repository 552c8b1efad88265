-- Parameters whose job id is not in the job table.
SELECT p.* FROM job_params p WHERE NOT EXISTS (SELECT 1 FROM job_catalog j WHERE j.job_id = p.job_id)
