WITH used AS (
    SELECT 'harness' AS kind, harness AS key_value, task_id, harness_rate IS NOT NULL AS has_rate,
        NULL::VARCHAR AS price_state
    FROM arrival_calls
    UNION ALL
    SELECT 'model', model, task_id, model_rate IS NOT NULL, CASE
        WHEN pico IS NOT NULL THEN 'complete'
        WHEN model IN (SELECT model FROM model_prices) THEN 'incomplete'
        ELSE 'missing'
    END
    FROM arrival_calls
)
SELECT
    kind, key_value, count(*) AS calls, count(DISTINCT task_id) AS sessions, has_rate, price_state,
    has_rate AND (kind = 'harness' OR price_state = 'complete') AS covered
FROM used
GROUP BY kind, key_value, has_rate, price_state
