WITH totals AS (
    SELECT
        model, harness, sum(pico) AS spent, sum(if(succeeded, pico, 0)) AS well_spent,
        sum(if(is_synthetic_retry, pico, 0)) AS wasted, count(*) FILTER (succeeded) AS n,
        count(*) AS total_calls
    FROM priced_attempts
    GROUP BY model, harness
)
SELECT
    model, harness, spent / 1e12 AS total_cost_usd, well_spent / 1e12 AS successful_cost_usd,
    n AS successful_calls, total_calls, wasted / 1e12 AS wasted_retry_cost_usd,
    sign(spent) * ((2 * abs(spent) + 1000000 * n) // (2000000 * nullif(n, 0))) / 1e6
        AS cost_per_successful_outcome_including_waste,
    sign(well_spent) * ((2 * abs(well_spent) + 1000000 * n) // (2000000 * nullif(n, 0))) / 1e6
        AS cost_per_successful_outcome_success_only
FROM totals
