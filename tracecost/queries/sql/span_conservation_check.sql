WITH nested AS (
    SELECT
        shard,
        count(*) AS sessions,
        count(*) FILTER (coalesce(list_count(spans), 0) = 0) AS sessions_without_calls,
        sum(span_count)::BIGINT AS listed_spans,
        sum(span_count - coalesce(list_count(spans), 0))::BIGINT AS null_spans
    FROM arrivals
    GROUP BY shard
),
flat AS (
    SELECT shard, count(*) AS n, count(DISTINCT call_id) AS ids FROM arrival_calls GROUP BY shard
)
SELECT
    nested.*, coalesce(n, 0) AS call_rows, coalesce(ids, 0) AS distinct_call_ids,
    call_rows + null_spans = nested.listed_spans AS conserved
FROM nested LEFT JOIN flat USING (shard)
