SELECT
    model,
    harness,
    count(DISTINCT task_id) AS tasks,
    count(DISTINCT task_id) FILTER (success) AS solved_tasks,
    sum(pico) / 1e12 AS total_cost_usd,
    solved_tasks / tasks AS solve_rate,
    total_cost_usd / nullif(solved_tasks, 0) AS cost_per_solved_task
FROM priced_attempts
GROUP BY model, harness
