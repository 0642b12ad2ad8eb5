WITH running AS (
    SELECT *, row_number() OVER task AS attempt_no, sum(pico) OVER task AS spent
    FROM distinct_attempts
    WHERE pico IS NOT NULL AND started IS NOT NULL
    WINDOW task AS (PARTITION BY task_id ORDER BY started, attempt_id)
)
SELECT task_id, attempt_id, attempt_no, started AS crossed_at, spent / 1e12 AS spent_usd
FROM running
WHERE spent > 1000000000000
QUALIFY attempt_no = min(attempt_no) OVER (PARTITION BY task_id)
