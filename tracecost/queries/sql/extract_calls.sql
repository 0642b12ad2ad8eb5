SELECT
    arrival_id, span_index, parent_span_id, model_request, model_response, task_id, run_id,
    trace_id, call_id, attempt_id, span_name, start_time, end_time, status_code::INT AS status_code,
    status_message, model, input_tokens::BIGINT AS input_tokens,
    output_tokens::BIGINT AS output_tokens, provider, input_message_length, output_message_length,
    has_tool_definitions, harness, benchmark, success, agent_cost, execution_time
FROM arrival_calls
