SELECT
    s.attempt_id AS retry_attempt_id, r.attempt_id AS real_attempt_id, s.call_id,
    s.started AS retry_start, r.started AS real_start,
    epoch_us(r.started) - epoch_us(s.ended) AS buffer_micros,
    coalesce(buffer_micros <= 0, false) AS is_inverted
FROM distinct_attempts s JOIN distinct_attempts r ON r.call_id = s.call_id
WHERE s.is_synthetic_retry AND NOT r.is_synthetic_retry
    AND abs(epoch_us(r.started) - epoch_us(s.started)) <= 15000000
