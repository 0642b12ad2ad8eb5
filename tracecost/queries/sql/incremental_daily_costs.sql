WITH first_deliveries AS (
    SELECT arrival_id
    FROM session_arrivals ANTI JOIN agent_sessions USING (session_id)
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY arrived_at, arrival_id) = 1
)
SELECT
    model,
    call_date,
    count(*) AS calls,
    count(*) FILTER (ok) AS successful_calls,
    sum(pico) / 1e12 AS total_cost_usd,
    total_cost_usd / nullif(successful_calls, 0) AS cost_per_success,
    count(arrival_id) AS added_calls
FROM described_rows
WHERE (source = 'sessions' OR arrival_id IN (FROM first_deliveries))
    AND pico IS NOT NULL AND call_date IS NOT NULL
GROUP BY model, call_date
