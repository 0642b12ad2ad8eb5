SELECT
    attempt_id, model, change_id,
    coalesce(billed_in * pico_in + billed_out * pico_out, pico) / 1e12 AS execution_cost_usd
FROM attempts a
LEFT JOIN LATERAL (
    SELECT change_id, pico_in, pico_out
    FROM revisions r
    WHERE r.model = a.model AND r.effective_from <= a.started
    ORDER BY effective_from DESC, change_id DESC
    LIMIT 1
) ON true
