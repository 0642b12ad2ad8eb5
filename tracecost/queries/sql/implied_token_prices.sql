WITH usage AS (
    SELECT max(model) AS model, max(agent_cost) AS c, sum(billed_in) / 1e6 AS x,
        sum(billed_out) / 1e6 AS y
    FROM session_calls
    WHERE agent_cost > 0 AND agent_cost::VARCHAR <> 'nan'
    GROUP BY task_id
    HAVING count(DISTINCT model) = 1 AND count(model) = count(*)
),
moments AS (
    SELECT model, count(*) AS sessions, sum(x * x) AS xx, sum(x * y) AS xy, sum(y * y) AS yy,
        sum(x * c) AS xc, sum(y * c) AS yc,
        if(xx * yy - xy * xy > 0.000001 * xx * yy, xx * yy - xy * xy, NULL) AS determinant
    FROM usage
    GROUP BY model
)
SELECT
    model,
    sessions,
    (xc * yy - yc * xy) / determinant AS implied_input_price,
    (yc * xx - xc * xy) / determinant AS implied_output_price,
    input_token_price_per_million AS card_input_price,
    output_token_price_per_million AS card_output_price
FROM moments LEFT JOIN model_prices USING (model)
