SELECT
    (3 - bit_count(grouping(bill_month, provider, model)))::INT AS depth,
    bill_month,
    provider,
    model,
    count(*) FILTER (NOT is_synthetic_retry) AS real_calls,
    coalesce(sum(tokens_in) FILTER (NOT is_synthetic_retry), 0) AS input_tokens,
    coalesce(sum(tokens_out) FILTER (NOT is_synthetic_retry), 0) AS output_tokens,
    coalesce(sum(pico) FILTER (NOT is_synthetic_retry), 0) / 1e12 AS real_cost_usd,
    coalesce(sum(pico) FILTER (is_synthetic_retry), 0) / 1e12 AS retry_cost_usd
FROM (SELECT *, date_trunc('month', call_date)::DATE AS bill_month FROM priced_attempts)
GROUP BY ROLLUP (bill_month, provider, model)
