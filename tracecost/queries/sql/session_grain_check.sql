WITH ids AS (SELECT source, session_id, count(*) AS n FROM all_sessions GROUP BY ALL)
SELECT
    table_name,
    '' AS missing_columns,
    extra_columns,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (session_id IS NULL), 0)::BIGINT AS null_keys,
    count(session_id) AS distinct_keys,
    count(session_id) FILTER (n > 1) AS repeated_keys,
    row_count = distinct_keys AS grain_ok
FROM (VALUES
    ('agent_sessions', 'sessions', 'shard'),
    ('session_arrivals', 'arrivals', 'arrival_id,arrived_at,shard')
) t (table_name, tag, extra_columns)
LEFT JOIN ids ON source = tag
GROUP BY table_name, extra_columns
