SELECT
    task_id, run_id, harness, benchmark, model, provider, outcome_state,
    pico / 1e12 AS execution_cost_usd, is_synthetic_retry
FROM priced_attempts
