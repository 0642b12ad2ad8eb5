SELECT
    call_id, attempt_id, harness, model, harness_rate, model_rate, risk AS relative_risk,
    probability AS injection_probability, draw AS hash_uniform,
    coalesce(draw < probability, false) AS is_selected_for_injection
FROM session_calls LEFT JOIN xxh_draws USING (call_id)
