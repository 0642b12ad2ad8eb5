SELECT
    arrival_id, span_index, call_id, started AS start_time, ended AS end_time, call_date,
    epoch_us(ended) - epoch_us(started) AS duration_micros,
    CASE
        WHEN started IS NULL THEN 'bad_start'
        WHEN ended IS NULL THEN 'bad_end'
        WHEN ended < started THEN 'reversed'
        ELSE 'ok'
    END AS time_state
FROM arrival_calls
