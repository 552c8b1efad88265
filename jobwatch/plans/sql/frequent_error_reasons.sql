-- Five most frequent reasons per error type, ties kept.
WITH c AS (
  SELECT nullif(error_type, '') AS error_type, error_reason, count(*) AS n FROM job_error GROUP BY 1, 2
), r AS (SELECT *, CAST(rank() OVER (PARTITION BY error_type ORDER BY n DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5
