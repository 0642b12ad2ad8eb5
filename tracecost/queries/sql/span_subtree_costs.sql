WITH RECURSIVE nodes AS (
    SELECT task_id, call_id, parent_span_id, coalesce(pico, 0) AS spent
    FROM session_calls
    WHERE call_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY task_id, call_id ORDER BY span_index) = 1
),
reached AS (
    SELECT task_id, call_id AS origin, spent, call_id, parent_span_id FROM nodes
    UNION
    SELECT r.task_id, r.origin, r.spent, n.call_id, n.parent_span_id
    FROM reached r JOIN nodes n ON n.task_id = r.task_id AND n.call_id = r.parent_span_id
),
upward AS (SELECT task_id, origin AS call_id, count(*) - 1 AS depth FROM reached GROUP BY ALL),
downward AS (SELECT task_id, call_id, count(*) AS n, sum(spent) AS total FROM reached GROUP BY ALL)
SELECT
    task_id AS session_id, call_id, depth, spent / 1e12 AS own_cost_usd, n AS subtree_calls,
    total / 1e12 AS subtree_cost_usd
FROM nodes JOIN upward USING (task_id, call_id) JOIN downward USING (task_id, call_id)
