SELECT
    shard, attempt_id, task_id, model, is_synthetic_retry,
    tokens_in AS input_tokens, tokens_out AS output_tokens, pico / 1e12 AS execution_cost_usd
FROM attempts
QUALIFY bool_and(pico IS NOT NULL) OVER ()
