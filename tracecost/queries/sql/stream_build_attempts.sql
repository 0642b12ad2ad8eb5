WITH usable AS (
    SELECT * FROM arrival_calls JOIN xxh_draws USING (call_id)
    WHERE started IS NOT NULL AND probability IS NOT NULL AND pico IS NOT NULL
)
SELECT
    arrival_id, span_index, attempt_id, model, started AS start_time, false AS is_synthetic_retry,
    outcome_state, pico / 1e12 AS execution_cost_usd
FROM usable
UNION ALL
SELECT
    arrival_id, span_index, call_id || '_attempt_0', model,
    started - to_milliseconds(duration_ms + buffer_ms), true, 'FAILED', input_pico / 1e12
FROM usable
WHERE draw < probability
