WITH decided AS (
    SELECT * FROM calls JOIN xxh_draws USING (call_id)
    QUALIFY bool_and(probability IS NOT NULL) OVER ()
)
SELECT
    attempt_id, call_id, task_id, harness, model, started AS start_time, ended AS end_time,
    started AS original_start_time, status_code, status_message, tokens_in AS input_tokens,
    tokens_out AS output_tokens, false AS is_synthetic_retry, NULL::VARCHAR AS error_type
FROM decided
UNION ALL
SELECT
    call_id || '_attempt_0', call_id, task_id, harness, model,
    started - to_milliseconds(duration_ms + buffer_ms), started - to_milliseconds(buffer_ms),
    started, 2, 'synthetic_failure', tokens_in, 0,
    true, ['rate_limit', 'timeout', 'malformed_response'][floor(3 * error_draw)::INT + 1]
FROM decided
WHERE draw < probability
