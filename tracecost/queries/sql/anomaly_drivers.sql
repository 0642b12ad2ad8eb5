WITH shares AS (
    SELECT
        model, call_date, harness, count(*) AS attempts,
        count(*) FILTER (succeeded) AS successful_calls, sum(pico) / 1e12 AS total_cost_usd,
        successful_calls * (max(micro_mean) / 1e6) AS expected_cost_usd
    FROM priced_attempts JOIN daily_baselines USING (model, call_date)
    WHERE is_anomaly
    GROUP BY model, call_date, harness
)
SELECT *, (row_number() OVER (
    PARTITION BY model, call_date ORDER BY abs(total_cost_usd - expected_cost_usd) DESC, harness
))::INT AS driver_rank
FROM shares
