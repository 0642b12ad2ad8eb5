SELECT
    count(*) AS attempts,
    coalesce(sum(pico), 0) / 1e12 AS total_cost_usd,
    coalesce(sum(pico) FILTER (is_synthetic_retry), 0) / 1e12 AS synthetic_cost_usd,
    coalesce(100 * synthetic_cost_usd / nullif(total_cost_usd, 0), 0) AS synthetic_pct
FROM priced_attempts
