WITH numbered AS (
    SELECT *, row_number() OVER task AS call_no, tokens_in - lag(tokens_in) OVER task AS growth
    FROM distinct_calls
    WHERE pico IS NOT NULL
    WINDOW task AS (PARTITION BY harness, task_id ORDER BY started NULLS LAST, call_id)
)
SELECT
    harness, call_no, count(*) AS calls, sum(pico) / 1e12 / count(*) AS mean_cost_usd,
    avg(tokens_in) AS mean_input_tokens, avg(growth) AS mean_token_growth
FROM numbered
GROUP BY harness, call_no
