SELECT
    table_name,
    constraint_name,
    count(source) AS checked_rows,
    count(source) FILTER (CASE constraint_name
        WHEN 'session_id_not_null' THEN session_id IS NULL
        WHEN 'run_id_not_null' THEN run_id IS NULL
        ELSE NOT harness_is_known
    END) AS violating_rows,
    if(violating_rows > 0, 'refused', 'added') AS first_try,
    if(violating_rows > 0, 'refused', 'skipped') AS second_try
FROM (
    SELECT *,
        unnest(['session_id_not_null', 'run_id_not_null', 'harness_known_value']) AS constraint_name
    FROM (VALUES
        ('agent_sessions', 'sessions'), ('session_arrivals', 'arrivals')
    ) t (table_name, tag)
)
LEFT JOIN sized_sessions ON source = tag
GROUP BY table_name, constraint_name
