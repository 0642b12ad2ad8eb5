SELECT
    unnest([1, 2, 3]) AS rule_no,
    unnest(['session_id_not_null', 'run_id_not_null', 'harness_known_value']) AS rule,
    count(*) AS checked_rows,
    unnest([
        count(*) - count(session_id),
        count(*) - count(run_id),
        count(*) FILTER (NOT harness_is_known)
    ]) AS violating_rows
FROM arrivals
