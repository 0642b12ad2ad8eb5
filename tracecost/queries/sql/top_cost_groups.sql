SELECT
    (row_number() OVER (ORDER BY sum(pico) DESC, model, harness))::INT AS cost_rank,
    model,
    harness,
    sum(pico) / 1e12 AS total_cost_usd,
    sum(if(is_synthetic_retry, pico, 0)) / 1e12 AS wasted_retry_cost_usd,
    count(*) FILTER (succeeded) AS successful_calls
FROM priced_attempts
GROUP BY model, harness
QUALIFY cost_rank <= 20
