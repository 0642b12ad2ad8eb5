WITH gaps AS (
    SELECT *, epoch_us(started) - epoch_us(lag(started) OVER (PARTITION BY run_id ORDER BY started))
        AS gap
    FROM calls
    WHERE pico IS NOT NULL AND run_id IS NOT NULL AND started IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY run_id ORDER BY started)
        AS burst
    FROM gaps
)
SELECT
    run_id, min(started) AS first_start, max(started) AS last_start, count(*) AS calls,
    count(*) FILTER (NOT ok) AS failed_calls, sum(pico) / 1e12 AS total_cost_usd
FROM numbered
GROUP BY run_id, burst
