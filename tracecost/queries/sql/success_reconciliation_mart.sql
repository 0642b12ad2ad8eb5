SELECT
    count(*) AS total_sessions,
    sum((NOT fully_aligned)::INT)::BIGINT AS mismatched_sessions,
    (20000 * mismatched_sessions + total_sessions) // (2 * nullif(total_sessions, 0)) / 100
        AS mismatch_rate_pct
FROM aligned_sessions
