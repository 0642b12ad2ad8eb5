"""Check that each synthetic retry has timestamps and ends before its real call starts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracecost.errors import Refused
from tracecost.functions.outcomes import REAL
from tracecost.operators.pairing import join_retries_to_calls

# These rules use the ``original_start_time`` column from `inject_retries`, so no join is needed.
TIMING_RULES = {
    "retry_has_times": f"{REAL} OR (start_time IS NOT NULL AND end_time IS NOT NULL)",
    "retry_ends_before_call": f"{REAL} OR coalesce(end_time < original_start_time, true)",
}


def find_retry_timing_violations(attempts: DataFrame) -> DataFrame:
    """Return retries that have a null timestamp, have no real call, or do not end before it."""
    return (
        join_retries_to_calls(
            attempts, "start_time AS retry_start", "end_time AS retry_end"
        )
        .selectExpr(
            "attempt_id",
            "call_id",
            """CASE
                WHEN retry_start IS NULL OR retry_end IS NULL THEN 'null_time'
                WHEN NOT has_real_call THEN 'no_real_call'
                WHEN retry_end >= real_start THEN 'inversion'
            END AS problem""",
            "retry_start",
            "retry_end",
            "real_start",
        )
        .filter("problem IS NOT NULL")
    )


def require_retry_timing(attempts: DataFrame) -> None:
    """Raise if any retry has a timing violation, reporting the count for each problem."""
    counts = sorted(
        find_retry_timing_violations(attempts).groupBy("problem").count().collect()
    )
    if counts:
        raise Refused(
            "faulty retries: " + ", ".join(f"{n} {problem}" for problem, n in counts)
        )
