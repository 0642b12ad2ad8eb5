SELECT
    model,
    has_tool_definitions,
    if(input_message_length > 0, length(input_message_length::VARCHAR), 0)::INT AS size_digits,
    count(*) AS calls,
    count(*) FILTER (NOT ok) AS failed_calls,
    sum(pico) / 1e12 AS total_cost_usd,
    sum(input_message_length) FILTER (input_message_length > 0 AND tokens_in > 0)
        / sum(tokens_in) FILTER (input_message_length > 0 AND tokens_in > 0) AS chars_per_token
FROM calls
WHERE pico IS NOT NULL
GROUP BY 1, 2, 3
