SELECT
    model,
    harness,
    count(*) AS attempts,
    count(*) FILTER (tokens_in > 200000) AS long_attempts,
    sum(pico) / 1e12 AS flat_cost_usd,
    sum(coalesce(
        CASE WHEN tokens_in > 200000 THEN
            billed_in * round(long_input_price_per_million * 1e6)::HUGEINT
            + billed_out * round(long_output_price_per_million * 1e6)::HUGEINT
        END,
        pico
    )) / 1e12 AS tiered_cost_usd
FROM priced_attempts JOIN model_prices USING (model)
GROUP BY model, harness
