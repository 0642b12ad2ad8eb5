SELECT
    'harness' AS kind, harness AS key_value, count(*) AS calls, count(DISTINCT task_id) AS sessions
FROM call_attempts
GROUP BY harness
UNION ALL
SELECT 'model', model, count(*), count(DISTINCT task_id) FROM call_attempts GROUP BY model
