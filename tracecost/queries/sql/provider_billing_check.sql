SELECT
    a.model,
    a.provider,
    p.provider AS card_provider,
    coalesce(a.provider = p.provider, false) AS same_provider,
    count(*) AS attempts,
    sum(pico) / 1e12 AS total_cost_usd,
    total_cost_usd / nullif(sum(sum(pico)) OVER (PARTITION BY a.model) / 1e12, 0)
        AS model_cost_share
FROM priced_attempts a JOIN model_prices p ON p.model = a.model
GROUP BY a.model, a.provider, p.provider
