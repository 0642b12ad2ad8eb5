SELECT
    model, call_date, total_pico / 1e12 AS daily_total_cost, successes AS daily_successful_calls,
    micro_per_success / 1e6 AS cost_per_success, micro_mean / 1e6 AS rolling_7day_mean,
    micro_stddev / 1e6 AS rolling_7day_stddev, days_in_window, is_anomaly,
    days_in_window < 3 AS baseline_unreliable
FROM daily_baselines
