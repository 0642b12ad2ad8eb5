WITH final_sessions AS (
    SELECT session_id, arrival_id FROM sized_sessions
    WHERE source = 'sessions' OR is_valid
    QUALIFY row_number() OVER (
        PARTITION BY session_id ORDER BY arrived_at DESC NULLS LAST, arrival_id DESC
    ) = 1
),
usable AS (
    SELECT r.*, d.* EXCLUDE (call_id)
    FROM described_rows r
    JOIN final_sessions s
        ON s.session_id = r.task_id AND s.arrival_id IS NOT DISTINCT FROM r.arrival_id
    JOIN xxh_draws d ON d.call_id = r.call_id
    WHERE source IN ('sessions', 'arrivals')
        AND started IS NOT NULL AND probability IS NOT NULL AND pico IS NOT NULL
),
final_attempts AS (
    SELECT model, harness, started, pico, ok, false AS synthetic FROM usable
    UNION ALL
    SELECT model, harness, started - to_milliseconds(duration_ms + buffer_ms), input_pico, false, true
    FROM usable WHERE draw < probability
),
days AS (
    SELECT
        model, started::DATE AS day, sum(pico) AS spent, count(*) FILTER (ok) AS n,
        (sign(spent) * ((2 * abs(spent) + 1000000 * n) // (2000000 * nullif(n, 0))))::BIGINT AS micro
    FROM final_attempts
    GROUP BY model, day
),
flagged AS (
    SELECT
        model,
        count(*) OVER w >= 3 AND stddev_samp(micro) OVER w > 0
            AND abs(micro - avg(micro) OVER w) > 2 * stddev_samp(micro) OVER w AS is_anomaly
    FROM days
    WINDOW w AS (PARTITION BY model ORDER BY day ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
),
tasks AS (
    SELECT ((max(success) AND bool_and(ok)) OR (NOT max(success) AND NOT bool_or(ok))) IS TRUE
        AS aligned
    FROM usable
    GROUP BY task_id
)
SELECT
    model, harness, count(*) AS total_calls, count(*) FILTER (ok) AS successful_calls,
    sum(pico) / 1e12 AS total_cost_usd, sum(if(synthetic, pico, 0)) / 1e12 AS wasted_retry_cost_usd,
    (SELECT count(*) FROM flagged f WHERE f.model = a.model) AS model_days,
    (SELECT count(*) FROM flagged f WHERE f.model = a.model AND is_anomaly) AS anomaly_days,
    (SELECT count(*) FROM tasks) AS total_sessions,
    (SELECT count(*) FROM tasks WHERE NOT aligned) AS mismatched_sessions
FROM final_attempts a
GROUP BY model, harness
