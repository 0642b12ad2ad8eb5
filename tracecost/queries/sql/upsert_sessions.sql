SELECT
    session_id, run_id, harness, success, score, span_count, arrival_id,
    CASE
        WHEN source = 'sessions' THEN 'kept'
        WHEN session_id IN (SELECT session_id FROM agent_sessions) THEN 'replaced'
        ELSE 'inserted'
    END AS row_state
FROM sized_sessions
WHERE source = 'sessions' OR is_valid
QUALIFY row_number() OVER (
    PARTITION BY session_id ORDER BY arrived_at DESC NULLS LAST, arrival_id DESC
) = 1
