WITH decided AS (
    SELECT *, draw < probability AS retried
    FROM calls JOIN crc_draws USING (call_id)
    QUALIFY bool_and(probability IS NOT NULL) OVER ()
)
SELECT
    shard, task_id, call_id, attempt_id, harness, model,
    started + to_microseconds(if(retried, floor(duration_us), 0)::BIGINT) AS start_time,
    ended + to_microseconds(if(retried, floor(duration_us), 0)::BIGINT) AS end_time,
    status_code, tokens_in AS input_tokens, tokens_out AS output_tokens, output_message_length,
    false AS is_synthetic_retry, NULL::VARCHAR AS error_type
FROM decided
UNION ALL
SELECT
    shard, task_id, call_id, call_id || '_attempt_0', harness, model,
    started - to_microseconds(ceil(duration_us + buffer_us)::BIGINT),
    started - to_microseconds(ceil(buffer_us)::BIGINT),
    2, tokens_in, 0, 0,
    true, ['rate_limit', 'timeout', 'malformed_response'][floor(3 * error_draw)::INT + 1]
FROM decided
WHERE retried
