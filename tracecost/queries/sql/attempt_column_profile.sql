WITH boxed AS (
    SELECT
        task_id AS task, is_synthetic_retry AS synthetic,
        {text: COLUMNS(*)::VARCHAR, is_number: typeof(COLUMNS(*)) IN ('BIGINT', 'DOUBLE')}
    FROM call_attempts
),
cells AS (
    SELECT
        task, synthetic, column_name,
        CASE WHEN cell.is_number AND cell.text <> 'nan' THEN try_cast(cell.text AS DOUBLE) END
            AS number,
        CASE WHEN number = 0 THEN '0' WHEN cell.is_number THEN number::VARCHAR ELSE cell.text END
            AS value
    FROM (UNPIVOT boxed ON COLUMNS(* EXCLUDE (task, synthetic)) INTO NAME column_name VALUE cell)
),
varying_counts AS (
    SELECT column_name, synthetic, count(*) FILTER (kinds > 1) AS varying_tasks
    FROM (
        SELECT column_name, synthetic, count(DISTINCT [value]) AS kinds
        FROM cells GROUP BY column_name, synthetic, task
    )
    GROUP BY ALL
)
SELECT
    column_name, synthetic AS is_synthetic_retry, count(*) AS row_count,
    count(*) - count(value) AS missing_values, count(*) FILTER (value = '') AS empty_texts,
    count(DISTINCT value) AS distinct_values, min(number) AS min_number, max(number) AS max_number,
    any_value(varying_tasks) AS varying_tasks
FROM cells JOIN varying_counts USING (column_name, synthetic)
GROUP BY column_name, synthetic
