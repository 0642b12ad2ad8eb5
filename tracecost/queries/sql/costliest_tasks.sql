SELECT
    model,
    harness,
    (row_number() OVER (PARTITION BY model, harness ORDER BY sum(pico) DESC, task_id))::INT
        AS cost_rank,
    task_id,
    count(*) AS attempts,
    sum(pico) / 1e12 AS total_cost_usd,
    sum(if(is_synthetic_retry, pico, 0)) / 1e12 AS retry_cost_usd,
    coalesce(bool_or(success), false) AS solved
FROM priced_attempts
GROUP BY model, harness, task_id
QUALIFY cost_rank <= 10
