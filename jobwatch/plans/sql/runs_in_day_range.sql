-- History runs started yesterday or today.
SELECT * FROM run_history
WHERE length(start_time) >= 8
  AND substr(start_time, 1, 8) BETWEEN strftime(DATE '${YESTERDAY}', '%Y%m%d') AND strftime(DATE '${AS_OF}', '%Y%m%d')
