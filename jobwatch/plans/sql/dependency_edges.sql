-- Distinct (father, child) name pairs of dependency edges with a known father.
SELECT DISTINCT father_job_name AS src, child_job_name AS dst
FROM (${JOB_DEPENDENCIES}) d
WHERE father_job_name IS NOT NULL AND child_job_name IS NOT NULL
