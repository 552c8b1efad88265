-- Distinct report rows of owned jobs failing on their latest adjacent day.
WITH rep AS (${FAILURE_REPORT}),
c AS (${CONSECUTIVE_DAY_JOBS})
SELECT DISTINCT rep.* FROM rep
WHERE rep.execution_type IN ('Proyectos', 'Reliability')
  AND EXISTS (
    SELECT 1 FROM c WHERE lower(c.job_name) = lower(rep.job_name)
      AND c.start_time = try_strptime(substr(rep.start_time, 1, 8), '%Y%m%d')::DATE
  )
