-- Configuration name per job from launch variables, else the transfer id.
WITH v AS (
  SELECT job_id AS vid, param_value AS val FROM job_params
  WHERE lower(param_type) = 'variable'
    AND (param_value ILIKE '%-pe-% -o %' OR param_value ILIKE '%-gl-% -o %')
), m AS (
  SELECT j.job_id, j.job_name, j.cmd_line, v.vid, v.val,
         CASE WHEN v.val ILIKE '%-pe-% -o %' THEN strpos(lower(v.val), '-pe-')
              ELSE strpos(lower(v.val), '-gl-') END AS p,
         strpos(lower(j.cmd_line), 'transferid') AS tp
  FROM job_catalog j LEFT JOIN v ON j.job_id = v.vid
), n AS (
  SELECT *, strpos(lower(substr(val, p - 4)), ' -o ') - 1 AS len,
         substr(cmd_line, tp) AS tail
  FROM m
), t AS (
  SELECT *, strpos(tail, ' ') AS sp, strpos(lower(tail), '-n') AS dn FROM n
)
SELECT job_id, job_name,
  CASE
    WHEN vid IS NOT NULL THEN
      CASE WHEN p <= 8 OR len <= 0 THEN '' ELSE substr(val, p - 4, len) END
    WHEN tp > 0 THEN
      CASE WHEN dn - sp - 3 <= 0 THEN '' ELSE substr(tail, sp + 1, dn - sp - 3) END
    ELSE NULL
  END AS json_name
FROM t
