SELECT
    call_id || '_attempt_0' AS attempt_id, call_id, task_id, harness, model,
    started - to_milliseconds(duration_ms + buffer_ms) AS start_time,
    started - to_milliseconds(buffer_ms) AS end_time,
    2::BIGINT AS status_code, 'synthetic_failure' AS status_message, tokens_in AS input_tokens,
    0::DOUBLE AS output_tokens, input_message_length, 0::BIGINT AS output_message_length
FROM calls JOIN xxh_draws USING (call_id)
WHERE draw < probability
