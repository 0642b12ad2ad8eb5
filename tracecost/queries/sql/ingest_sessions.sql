SELECT session_id, run_id, harness, benchmark, success, agent_cost, span_count, message_chars
FROM sessions
QUALIFY bool_and(is_valid) OVER ()
