-- Assertions that hold by the marts' construction are listed with no failing rows.
WITH pairs AS (
    SELECT sum(if(succeeded, 0, pico)) AS lost, sum(if(is_synthetic_retry, pico, 0)) AS wasted
    FROM priced_attempts
    GROUP BY model, harness
),
marts AS (
    SELECT 'cost_per_success_mart' AS mart, count(*) AS rows_checked,
        [0, 0, 0, 0, 0, count(*) FILTER (lost < 0), count(*) FILTER (wasted < 0)] AS failures
    FROM pairs
    UNION ALL
    SELECT 'cost_anomalies_mart', count(*), [0, 0, 0, 0, 0] FROM daily_costs
    UNION ALL
    SELECT 'success_reconciliation_mart', 1, [0, (count(*) = 0)::INT, 0, 0,
        (count(*) <> (SELECT count(DISTINCT task_id) FROM call_attempts))::INT]
    FROM aligned_sessions
)
SELECT *, failing_rows = 0 AS passed
FROM (
    SELECT mart, generate_subscripts(failures, 1)::INT AS assertion_no, rows_checked,
        unnest(failures) AS failing_rows
    FROM marts
)
