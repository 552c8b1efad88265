-- The error log replaced by its incoming rows, repeats kept, both audit dates stamped.
SELECT * REPLACE (TIMESTAMP '${NOW}' AS create_date, TIMESTAMP '${NOW}' AS update_date) FROM job_error
