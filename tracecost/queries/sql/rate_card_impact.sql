WITH latest AS (
    SELECT * FROM revisions
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY effective_from DESC, change_id DESC) = 1
)
SELECT
    model,
    harness,
    count(*) AS attempts,
    change_id,
    sum(pico) / 1e12 AS old_cost_usd,
    sum(coalesce(billed_in * pico_in + billed_out * pico_out, pico)) / 1e12 AS new_cost_usd,
    new_cost_usd / nullif(old_cost_usd, 0) AS cost_ratio
FROM attempts LEFT JOIN latest USING (model)
GROUP BY model, harness, change_id
