-- Busy time is the sum of the gaps between consecutive starts and ends in which a call is open.
WITH edges AS (
    SELECT task_id, unnest([epoch_us(started), epoch_us(ended)]) AS moment, unnest([1, -1]) AS step
    FROM distinct_calls
    WHERE ended >= started
),
gaps AS (
    SELECT task_id, sum(step) OVER task AS open_calls,
        lead(moment, 1, moment) OVER task - moment AS gap
    FROM edges
    WINDOW task AS (PARTITION BY task_id ORDER BY moment)
),
spans AS (
    SELECT task_id, sum(gap)::BIGINT AS coverage_micros,
        sum(gap * sign(open_calls))::BIGINT AS busy_micros,
        sum(gap * open_calls)::BIGINT AS summed_micros
    FROM gaps
    GROUP BY task_id
),
tasks AS (
    SELECT task_id, count(*) AS calls, count(*) FILTER (ended >= started) AS timed_calls,
        max(execution_time) FILTER (execution_time::VARCHAR <> 'nan') AS execution_time
    FROM distinct_calls
    GROUP BY task_id
)
SELECT *, coverage_micros / 1e6 / if(execution_time > 0, execution_time, NULL) AS coverage_share
FROM tasks LEFT JOIN spans USING (task_id)
