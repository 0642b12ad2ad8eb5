SELECT
    ['pair', 'harness', 'model'][grouping(harness, model) + 1] AS grain,
    harness,
    model,
    count(*) AS calls,
    count(*) FILTER (NOT ok) AS failed_calls,
    failed_calls / count(*) AS observed_rate,
    CASE grain WHEN 'harness' THEN max(harness_rate) WHEN 'model' THEN max(model_rate) END
        AS configured_rate
FROM calls
WHERE harness IS NOT NULL AND model IS NOT NULL
GROUP BY GROUPING SETS ((harness), (model), (harness, model))
