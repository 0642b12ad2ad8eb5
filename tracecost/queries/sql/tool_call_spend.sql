WITH parsed AS (
    SELECT task_id, span_index, harness, pico, list_transform(
        list_filter(
            json_extract(if(json_valid(output_messages), output_messages, '[]'), '$[*].parts[*]'),
            lambda part: (part ->> '$.type') = 'tool_call' AND json_type(part, '$.name') = 'VARCHAR'
        ),
        lambda part: part ->> '$.name'
    ) AS tools
    FROM session_calls
    WHERE pico IS NOT NULL
)
SELECT
    harness, tool_name, count(tool_name) AS tool_uses,
    count(DISTINCT (task_id, span_index)) AS calls,
    fsum(pico / 1e12 / greatest(len(tools), 1)) AS attributed_cost_usd
FROM (SELECT *, unnest(if(len(tools) > 0, tools, [NULL])) AS tool_name FROM parsed)
GROUP BY harness, tool_name
