-- Job names held by more than one job id.
SELECT job_name, count(*) AS n_ids, min(job_id) AS min_job_id, max(job_id) AS max_job_id
FROM job_catalog WHERE job_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
