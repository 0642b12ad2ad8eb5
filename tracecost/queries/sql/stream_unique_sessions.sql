SELECT
    session_id, arrival_id, shard, make_timestamp(epoch_us(arrived_at)) AS arrived_at, harness,
    success, span_count
FROM arrivals
WHERE session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY arrived_at, arrival_id) = 1
