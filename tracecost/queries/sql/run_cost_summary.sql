SELECT
    run_id,
    count(DISTINCT task_id) AS tasks,
    count(DISTINCT task_id) FILTER (success) AS solved_tasks,
    count(DISTINCT model) AS models,
    count(*) AS attempts,
    sum(pico) / 1e12 AS total_cost_usd,
    sum(if(is_synthetic_retry, pico, 0)) / 1e12 AS retry_cost_usd,
    total_cost_usd / nullif(solved_tasks, 0) AS cost_per_solved_task,
    min(started) AS first_start,
    max(ended) AS last_end
FROM priced_attempts
GROUP BY run_id
