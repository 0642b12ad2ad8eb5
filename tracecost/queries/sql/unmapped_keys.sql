SELECT 'unknown_harness' AS problem, harness AS key_value
FROM arrival_calls
WHERE harness_rate IS NULL
UNION
SELECT if(model IS NULL, 'null_model', 'unrated_model'), model
FROM arrival_calls
WHERE model_rate IS NULL
UNION
SELECT
    if(model IN (SELECT model FROM model_prices), 'incompletely_priced_model', 'unpriced_model'),
    model
FROM arrival_calls
WHERE model IS NOT NULL AND pico IS NULL
