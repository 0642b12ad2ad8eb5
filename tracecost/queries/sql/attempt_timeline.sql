SELECT
    task_id, row_number() OVER task AS attempt_no, attempt_id, started AS start_time,
    ended AS end_time, is_synthetic_retry, outcome_state,
    epoch_us(started) - epoch_us(lag(ended) OVER task) AS wait_micros
FROM distinct_attempts
WINDOW task AS (PARTITION BY task_id ORDER BY started NULLS LAST, attempt_id)
