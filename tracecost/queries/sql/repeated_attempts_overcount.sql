SELECT
    model,
    harness,
    count(*) AS row_count,
    count(*) FILTER (copy_no = 1) AS distinct_attempts,
    count(*) FILTER (copy_no = 2) AS repeated_attempts,
    sum(if(copy_no = 1, pico, 0)) / 1e12 AS distinct_cost_usd,
    sum(if(copy_no > 1, pico, 0)) / 1e12 AS surplus_cost_usd
FROM (SELECT *, row_number() OVER (PARTITION BY attempt_id) AS copy_no FROM priced_attempts)
GROUP BY model, harness
