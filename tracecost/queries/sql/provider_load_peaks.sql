WITH starts AS (
    SELECT provider, call_date, epoch_us(started) AS t, epoch_us(ended) AS until,
        billed_in + billed_out AS tokens
    FROM distinct_calls
    WHERE started IS NOT NULL
),
loads AS (
    SELECT
        provider,
        call_date,
        (
            SELECT count(*) FROM starts o
            WHERE o.provider IS NOT DISTINCT FROM s.provider AND o.t <= s.t AND s.t < o.until
        ) AS in_flight,
        count(*) OVER minute AS recent_calls,
        sum(tokens) OVER minute AS recent_tokens
    FROM starts s
    WINDOW minute AS (PARTITION BY provider ORDER BY t RANGE 59999999 PRECEDING)
)
SELECT
    provider, call_date, count(*) AS calls, max(in_flight) AS peak_in_flight,
    max(recent_calls) AS peak_calls_per_minute, max(recent_tokens)::DOUBLE AS peak_tokens_per_minute
FROM loads
GROUP BY provider, call_date
