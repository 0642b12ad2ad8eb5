SELECT arrival_id, shard, session_id, run_id, harness, success, span_count, message_chars
FROM arrivals
