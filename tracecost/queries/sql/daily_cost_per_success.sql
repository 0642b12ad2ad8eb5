SELECT
    model, call_date, total_pico / 1e12 AS daily_total_cost, retry_pico / 1e12 AS daily_retry_cost,
    successes AS daily_successful_calls, micro_per_success / 1e6 AS cost_per_success
FROM daily_costs
