SELECT
    model,
    harness,
    sum(if(is_synthetic_retry, pico, 0)) / 1e12 AS retry_usd,
    sum(if(NOT is_synthetic_retry AND NOT ok, pico, 0)) / 1e12 AS failed_call_usd,
    sum(if(succeeded AND success, pico, 0)) / 1e12 AS solved_task_usd,
    sum(if(succeeded AND NOT success, pico, 0)) / 1e12 AS unsolved_task_usd,
    sum(if(succeeded AND success IS NULL, pico, 0)) / 1e12 AS ungraded_task_usd,
    sum(pico) / 1e12 AS total_cost_usd,
    solved_task_usd / nullif(total_cost_usd, 0) AS productive_share
FROM priced_attempts
GROUP BY model, harness
