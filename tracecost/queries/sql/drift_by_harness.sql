SELECT
    harness,
    harness_rate,
    count(*) FILTER (NOT is_synthetic_retry) AS real_rows,
    count(*) FILTER (is_synthetic_retry) AS synthetic_rows,
    synthetic_rows / real_rows AS actual_rate,
    favg(probability) FILTER (NOT is_synthetic_retry) AS expected_rate,
    actual_rate - expected_rate AS drift,
    abs(drift) > 0.05 AS is_drifting
FROM attempts
WHERE probability IS NOT NULL
GROUP BY harness, harness_rate
HAVING real_rows > 0
