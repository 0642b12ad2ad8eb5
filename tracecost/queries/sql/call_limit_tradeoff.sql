WITH numbered AS (
    SELECT
        harness, task_id, pico,
        row_number() OVER (task ORDER BY started NULLS LAST, call_id) AS call_no,
        bool_or(success) OVER task AS solved
    FROM distinct_calls
    WHERE pico IS NOT NULL
    WINDOW task AS (PARTITION BY harness, task_id)
)
SELECT
    harness,
    call_limit,
    count(DISTINCT task_id) AS tasks,
    count(DISTINCT task_id) FILTER (solved) AS solved_tasks,
    count(DISTINCT task_id) FILTER (call_no > call_limit) AS cut_tasks,
    count(DISTINCT task_id) FILTER (call_no > call_limit AND solved) AS cut_solved_tasks,
    sum(pico) / 1e12 AS total_cost_usd,
    sum(if(call_no > call_limit, pico, 0)) / 1e12 AS saved_cost_usd
FROM (SELECT *, unnest([5, 10, 25, 50, 100]) AS call_limit FROM numbered)
GROUP BY harness, call_limit
