SELECT task_id, session_success, total_calls, successful_calls, fully_aligned FROM aligned_sessions
