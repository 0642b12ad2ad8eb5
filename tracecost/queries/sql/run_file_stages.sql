WITH spend AS (
    SELECT
        shard,
        count(*) AS real_calls,
        count(*) FILTER (draw < probability) AS retries,
        sum(pico) AS real_pico,
        sum(if(draw < probability, input_pico, 0)) AS retry_pico
    FROM session_calls JOIN crc_draws USING (call_id)
    GROUP BY shard
)
SELECT
    shard,
    sessions,
    coalesce(real_calls, 0) AS real_calls,
    coalesce(retries, 0) AS synthetic_retries,
    coalesce(real_pico + retry_pico, 0) / 1e12 AS total_cost_usd,
    coalesce(retry_pico, 0) / 1e12 AS retry_cost_usd
FROM (SELECT shard, count(*) AS sessions FROM agent_sessions GROUP BY shard)
LEFT JOIN spend USING (shard)
WHERE NOT EXISTS (FROM session_calls WHERE call_id IS NULL OR probability IS NULL OR pico IS NULL)
