SELECT
    shard,
    count(*) AS offered_rows,
    count(*) FILTER (session_id IS NULL) AS null_session_ids,
    count(*) FILTER (run_id IS NULL) AS null_run_ids,
    count(*) FILTER (NOT harness_is_known) AS unknown_harnesses,
    bool_and(is_valid) AS accepted,
    if(accepted, offered_rows, 0) AS stored_rows
FROM arrivals
GROUP BY shard
