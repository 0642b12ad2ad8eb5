WITH calendar AS (
    SELECT model,
        unnest(generate_series(min(call_date), max(call_date), INTERVAL 1 DAY))::DATE AS call_date
    FROM daily_costs
    GROUP BY model
),
compared AS (
    SELECT
        *,
        count(micro_per_success) OVER week AS baseline_days,
        avg(micro_per_success) OVER week AS micro_mean,
        stddev_samp(micro_per_success) OVER week AS micro_stddev
    FROM calendar LEFT JOIN daily_costs USING (model, call_date)
    WINDOW week AS (PARTITION BY model ORDER BY call_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT
    model,
    call_date,
    coalesce(total_pico, 0) / 1e12 AS daily_total_cost,
    coalesce(successes, 0) AS daily_successful_calls,
    micro_per_success / 1e6 AS cost_per_success,
    baseline_days,
    micro_mean / 1e6 AS baseline_mean,
    micro_stddev / 1e6 AS baseline_stddev,
    coalesce(baseline_days >= 3 AND micro_stddev > 0
        AND abs(micro_per_success - micro_mean) > 2 * micro_stddev, false) AS is_anomaly
FROM compared
