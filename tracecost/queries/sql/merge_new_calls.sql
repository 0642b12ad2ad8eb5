SELECT
    call_id, task_id, harness, success, model, status_code::INT AS status_code,
    input_tokens::BIGINT AS input_tokens, output_tokens::BIGINT AS output_tokens, arrival_id
FROM all_rows
WHERE source IN ('sessions', 'arrivals') AND call_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY call_id ORDER BY arrived_at NULLS FIRST, arrival_id, task_id, span_index
) = 1
