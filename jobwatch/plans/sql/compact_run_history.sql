-- History with its start month.
SELECT *, substr(start_time, 1, 6) AS period FROM run_history
