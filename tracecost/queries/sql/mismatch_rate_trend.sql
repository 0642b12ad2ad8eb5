SELECT
    session_date,
    count(*) AS total_sessions,
    count(*) FILTER (NOT fully_aligned) AS mismatched_sessions,
    100 * mismatched_sessions / total_sessions AS mismatch_rate_pct,
    100 * sum(mismatched_sessions) OVER week / sum(total_sessions) OVER week AS prior_rate_pct
FROM aligned_sessions
WHERE session_date IS NOT NULL
GROUP BY session_date
WINDOW week AS (
    ORDER BY session_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
