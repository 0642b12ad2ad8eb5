SELECT
    harness,
    count(*) AS retries,
    count(*) FILTER (error_type = 'rate_limit') AS rate_limit,
    count(*) FILTER (error_type = 'timeout') AS timeout,
    count(*) FILTER (error_type = 'malformed_response') AS malformed_response,
    ((rate_limit - timeout) ** 2 + (timeout - malformed_response) ** 2
        + (malformed_response - rate_limit) ** 2)
        / nullif(rate_limit + timeout + malformed_response, 0) AS chi_square
FROM call_attempts
WHERE is_synthetic_retry
GROUP BY harness
