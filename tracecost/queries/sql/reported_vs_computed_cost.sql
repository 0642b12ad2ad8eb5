SELECT
    s.session_id,
    s.agent_cost,
    s.total_tokens,
    count(c.task_id) AS calls,
    count(c.task_id) FILTER (tokens_in + tokens_out IS NULL) AS calls_without_usage,
    coalesce(sum(billed_in + billed_out), 0)::BIGINT AS span_tokens,
    if(count(pico) = count(c.task_id), coalesce(sum(pico), 0) / 1e12, NULL) AS computed_cost_usd,
    computed_cost_usd / if(s.agent_cost > 0 AND s.agent_cost::VARCHAR <> 'nan', s.agent_cost, NULL)
        AS cost_ratio
FROM agent_sessions s LEFT JOIN session_calls c ON c.task_id = s.session_id
GROUP BY 1, 2, 3
