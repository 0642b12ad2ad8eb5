SELECT
    arrival_id, span_index, call_id, model, pico / 1e12 AS execution_cost_usd,
    if(pico IS NULL, 'missing', 'negative') AS problem
FROM arrival_calls
WHERE pico IS NULL OR pico < 0
