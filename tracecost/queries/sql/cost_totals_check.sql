WITH grains AS (
    SELECT 'attempt' AS grain, count(*) AS group_count, count(*) AS attempts, sum(pico) AS total
    FROM priced_attempts
    UNION ALL
    SELECT 'model', count(DISTINCT model), count(*), sum(pico) FROM priced_attempts
    UNION ALL
    SELECT 'model_harness', count(DISTINCT (model, harness)), count(*), sum(pico)
    FROM priced_attempts
    UNION ALL
    SELECT 'task', count(DISTINCT task_id), count(*), sum(pico) FROM priced_attempts
    UNION ALL
    SELECT 'model_day', count(DISTINCT (model, call_date)), count(*), sum(pico)
    FROM priced_attempts
    WHERE call_date IS NOT NULL
)
SELECT
    grain, group_count, attempts, coalesce(total, 0) / 1e12 AS total_cost_usd,
    abs(coalesce(total, 0) - (SELECT coalesce(sum(pico), 0) FROM priced_attempts)) < 1000000
        AS reconciles
FROM grains
