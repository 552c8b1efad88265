-- Month, workload category, cadence and duration of every unified run.
WITH u AS (${UNIFY_RUNS})
SELECT job_name, order_id, order_date, start_time,
       substr(start_time, 1, 6) AS period,
       ${CATEGORY(sub_application, folder, job_name)} AS execution_category,
       ${FREQUENCY(folder)} AS frecuency,
       ${MINUTES(start_time, end_time)} AS execution_time
FROM u
