SELECT
    shard,
    count(*) FILTER (NOT is_synthetic_retry) AS real_rows,
    count(*) FILTER (is_synthetic_retry) AS synthetic_rows,
    coalesce(synthetic_rows / nullif(real_rows, 0), 0) AS injection_rate,
    (SELECT favg(failure_rate) FROM model_rates) AS mean_model_rate
FROM call_attempts
GROUP BY ROLLUP (shard)
