SELECT
    attempt_id,
    a.call_id,
    CASE
        WHEN started IS NULL OR ended IS NULL THEN 'null_time'
        WHEN r.call_id IS NULL THEN 'no_real_call'
        WHEN ended >= real_start THEN 'inversion'
    END AS problem,
    started AS retry_start,
    ended AS retry_end,
    real_start
FROM distinct_attempts a LEFT JOIN real_starts r ON r.call_id = a.call_id
WHERE is_synthetic_retry AND problem IS NOT NULL
