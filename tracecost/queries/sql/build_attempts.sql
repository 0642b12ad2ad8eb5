SELECT
    attempt_id, call_id, task_id, run_id, trace_id, harness, benchmark, success, model, provider,
    started AS start_time, ended AS end_time, status_code::INT AS status_code,
    input_tokens::BIGINT AS input_tokens, output_tokens::BIGINT AS output_tokens,
    is_synthetic_retry, outcome_state, pico / 1e12 AS execution_cost_usd
FROM built_attempts
