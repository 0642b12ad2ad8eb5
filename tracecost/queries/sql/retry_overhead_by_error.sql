SELECT
    model,
    error_type,
    count(*) AS retries,
    sum(pico) / 1e12 AS retry_cost_usd,
    count(*) FILTER (lead_us > 0) AS timed_retries,
    sum(lead_us) FILTER (lead_us > 0) / 1e6 AS total_lead_seconds,
    max(lead_us) FILTER (lead_us > 0) / 1e6 AS max_lead_seconds
FROM (
    SELECT *, epoch_us(real_start) - epoch_us(started) AS lead_us
    FROM distinct_attempts LEFT JOIN real_starts USING (call_id)
)
WHERE is_synthetic_retry AND pico IS NOT NULL
GROUP BY model, error_type
