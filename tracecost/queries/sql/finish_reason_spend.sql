WITH labelled AS (
    SELECT *, list_distinct(list_transform(finish_reasons, lambda r: lower(r))) AS reasons
    FROM session_calls
    WHERE pico IS NOT NULL
)
SELECT
    model, finish_reason, count(*) AS calls, sum(billed_out)::BIGINT AS output_tokens,
    sum(pico) / 1e12 AS total_cost_usd,
    count(*) FILTER (tokens_out >= output_token_limit) AS calls_at_limit
FROM (SELECT *, unnest(if(len(reasons) > 0, reasons, [NULL])) AS finish_reason FROM labelled)
GROUP BY model, finish_reason
