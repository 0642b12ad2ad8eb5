WITH ordered AS (
    SELECT
        *,
        if(
            epoch_us(started) - epoch_us(lag(started) OVER w) <= 300000000
                AND lag(tokens_in) OVER w <= tokens_in,
            lag(tokens_in) OVER w, 0
        ) AS cacheable
    FROM distinct_calls JOIN model_prices USING (model)
    WHERE started IS NOT NULL AND tokens_in > 0 AND input_token_price_per_million IS NOT NULL
    WINDOW w AS (PARTITION BY task_id, model ORDER BY started, call_id)
)
SELECT
    model, harness, count(*) AS calls, count(*) FILTER (cacheable > 0) AS warm_calls,
    sum(tokens_in) AS input_tokens, sum(cacheable) AS cacheable_tokens,
    fsum(tokens_in * input_token_price_per_million) / 1e6 AS input_cost_usd,
    fsum(cacheable * input_token_price_per_million) / 1e6 AS cacheable_cost_usd
FROM ordered
GROUP BY model, harness
