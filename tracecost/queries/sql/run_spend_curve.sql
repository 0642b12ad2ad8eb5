SELECT
    run_id, row_number() OVER run AS attempt_no, attempt_id, started AS start_time,
    pico / 1e12 AS execution_cost_usd, sum(pico) OVER run / 1e12 AS running_cost_usd
FROM distinct_attempts
WHERE pico IS NOT NULL AND run_id IS NOT NULL AND started IS NOT NULL
WINDOW run AS (PARTITION BY run_id ORDER BY started, attempt_id)
