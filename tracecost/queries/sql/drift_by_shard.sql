SELECT
    shard,
    count(*) FILTER (NOT is_synthetic_retry) AS real_rows,
    count(*) FILTER (is_synthetic_retry) AS synthetic_rows,
    fsum(probability) FILTER (NOT is_synthetic_retry) AS expected_retries,
    (synthetic_rows - expected_retries) / real_rows AS drift,
    (synthetic_rows - expected_retries)
        / nullif(sqrt(fsum(probability * (1 - probability)) FILTER (NOT is_synthetic_retry)), 0)
        AS z_score
FROM attempts
WHERE probability IS NOT NULL
GROUP BY shard
HAVING real_rows > 0
