WITH pairs AS (
    SELECT benchmark, model, harness, count(DISTINCT task_id) AS tasks,
        count(DISTINCT task_id) FILTER (success) AS solved, sum(pico) AS spent
    FROM priced_attempts
    GROUP BY ALL
)
SELECT
    benchmark, model, harness, tasks, solved / tasks AS solve_rate,
    spent / (tasks * 1e12) AS cost_per_task,
    NOT EXISTS (
        FROM pairs o
        WHERE o.benchmark IS NOT DISTINCT FROM p.benchmark
            AND o.spent * p.tasks <= p.spent * o.tasks AND o.solved * p.tasks >= p.solved * o.tasks
            AND (o.spent * p.tasks < p.spent * o.tasks OR o.solved * p.tasks > p.solved * o.tasks)
    ) AS on_frontier
FROM pairs p
