SELECT
    model,
    count(*) AS calls,
    count(*) FILTER (c.draw < probability) AS crc_retries,
    count(*) FILTER (x.draw < probability) AS xxh_retries,
    count(*) FILTER (greatest(c.draw, x.draw) < probability) AS shared_retries,
    sum(pico + if(c.draw < probability, input_pico, 0)) / 1e12 AS crc_total_cost_usd,
    sum(pico + if(x.draw < probability, input_pico, 0)) / 1e12 AS xxh_total_cost_usd
FROM calls JOIN crc_draws c USING (call_id) JOIN xxh_draws x USING (call_id)
WHERE pico IS NOT NULL AND probability IS NOT NULL
GROUP BY model
