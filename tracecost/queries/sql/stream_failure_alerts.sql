SELECT
    model,
    time_bucket(INTERVAL 15 MINUTES, started) - to_minutes(back) AS window_start,
    count(*) AS calls,
    count(*) FILTER (NOT ok) AS failed_calls,
    failed_calls / count(*) AS failure_rate,
    coalesce(count(*) >= 20 AND round(failure_rate - max(model_rate), 12) > 0.05, false) AS is_alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM calls)
WHERE model IS NOT NULL AND started IS NOT NULL
GROUP BY 1, 2
