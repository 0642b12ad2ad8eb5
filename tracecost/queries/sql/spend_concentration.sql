WITH tasks AS (
    SELECT
        sum(pico) AS spent,
        (100 * (row_number() OVER (ORDER BY spent DESC, task_id) - 1) // count(*) OVER () + 1)::INT
            AS band
    FROM priced_attempts
    GROUP BY task_id
)
SELECT
    band,
    count(*) AS tasks,
    sum(spent) / 1e12 AS band_cost_usd,
    min(spent) / 1e12 AS min_task_cost_usd,
    max(spent) / 1e12 AS max_task_cost_usd,
    (sum(sum(spent)) OVER (ORDER BY band) / 1e12) / nullif(sum(sum(spent)) OVER () / 1e12, 0)
        AS cumulative_share
FROM tasks
GROUP BY band
