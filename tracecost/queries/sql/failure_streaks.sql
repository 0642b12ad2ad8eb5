WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY task_id ORDER BY started NULLS LAST, call_id) AS call_no,
        row_number() OVER (PARTITION BY task_id, ok ORDER BY started NULLS LAST, call_id)
            AS kind_no,
        count(*) OVER (PARTITION BY task_id) AS task_calls
    FROM distinct_calls
)
SELECT
    task_id,
    min(call_no) AS first_call_no,
    arg_min(call_id, call_no) AS first_call_id,
    count(*) AS streak_calls,
    if(count(pico) = count(*), sum(pico) / 1e12, NULL) AS streak_cost_usd,
    max(call_no) < max(task_calls) AS recovered
FROM numbered
WHERE NOT ok
GROUP BY task_id, call_no - kind_no
HAVING count(*) >= 2
