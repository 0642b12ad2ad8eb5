WITH pairs AS (
    SELECT harness, model, harness_rate, model_rate, raw_risk, probability AS clipped,
        count(*) AS calls, sum(input_pico) / 1e12 AS input_cost
    FROM calls
    WHERE pico IS NOT NULL AND probability IS NOT NULL
    GROUP BY ALL
)
SELECT
    harness, model, formula, calls, probability, calls * probability AS expected_retries,
    input_cost * probability AS expected_retry_cost_usd
FROM (
    SELECT *, unnest(['averaged', 'unclipped', 'clipped']) AS formula,
        unnest([(harness_rate + model_rate) / 2, least(0.95, harness_rate * raw_risk), clipped])
            AS probability
    FROM pairs
)
