-- Jobs ranked by failed runs over four months, ties at rank 20 kept.
WITH u AS (${UNIFY_RUNS}),
c AS (
  SELECT job_name, count(*) AS failed_runs FROM u
  WHERE lower(execution_status) IN ('notok', 'ended not ok') AND substr(start_time, 1, 6) IN (${PERIODS})
  GROUP BY 1
), r AS (SELECT *, CAST(rank() OVER (ORDER BY failed_runs DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 20
