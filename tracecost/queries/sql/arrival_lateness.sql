WITH starts AS (
    SELECT
        a.arrival_id,
        make_timestamp(epoch_us(a.arrived_at))::DATE AS arrival_date,
        call_date,
        (epoch_us(a.arrived_at) - epoch_us(max(started) OVER (PARTITION BY a.arrival_id))) / 1e6
            AS delay
    FROM session_arrivals a LEFT JOIN arrival_calls c ON c.arrival_id = a.arrival_id
)
SELECT
    arrival_date,
    count(DISTINCT arrival_id) AS arrivals,
    count(DISTINCT arrival_id) FILTER (delay IS NULL) AS undated_arrivals,
    count(DISTINCT arrival_id) FILTER (delay > 86400) AS late_arrivals,
    max(delay) AS max_delay_seconds,
    min(call_date) AS oldest_call_date,
    count(DISTINCT call_date) AS call_dates
FROM starts
GROUP BY arrival_date
