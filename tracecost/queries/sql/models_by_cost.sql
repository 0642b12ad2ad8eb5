SELECT
    model, count(*) AS attempts, sum(pico) / 1e12 AS total_cost_usd,
    (row_number() OVER (ORDER BY sum(pico) DESC, model))::INT AS cost_rank
FROM priced_attempts
GROUP BY model
