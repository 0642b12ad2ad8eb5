SELECT
    shard, count(*) AS stored_rows, count(DISTINCT session_id) AS distinct_sessions,
    sum(span_count)::BIGINT AS listed_spans
FROM arrivals
GROUP BY shard
