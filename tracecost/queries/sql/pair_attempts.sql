SELECT
    a.call_id, attempt_id, started AS retry_start, ended AS retry_end, real_start,
    r.call_id IS NOT NULL AS has_real_call
FROM distinct_attempts a LEFT JOIN real_starts r ON r.call_id = a.call_id
WHERE is_synthetic_retry
