SELECT
    arrival_id, span_index, call_id, model,
    CASE
        WHEN task_id IS NULL OR run_id IS NULL OR call_id IS NULL THEN 'null_id'
        WHEN harness_rate IS NULL THEN 'unknown_harness'
        WHEN model IS NULL THEN 'null_model'
        WHEN model_rate IS NULL THEN 'unrated_model'
        WHEN pico IS NULL THEN 'unpriced_model'
        WHEN started IS NULL THEN 'bad_start'
        WHEN pico < 0 THEN 'negative_cost'
    END AS reject_reason,
    if(reject_reason IS NULL, pico / 1e12, NULL) AS execution_cost_usd
FROM arrival_calls
