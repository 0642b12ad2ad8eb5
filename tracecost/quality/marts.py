"""Row-level assertions for the stored marts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tracecost.errors import Refused
from tracecost.names import ANOMALY_MART, COST_MART, RECONCILIATION_MART
from tracecost.quality.rules import count_violations, not_null, sql_text


def mart_assertions(expected_sessions: int) -> dict[str, dict[str, str]]:
    """Return the named assertions for each mart."""
    return {
        COST_MART: {
            **not_null("model", "harness", "total_cost_usd", "successful_calls"),
            "successes_within_calls": "successful_calls <= total_calls",
            "successful_cost_within_total": "total_cost_usd >= successful_cost_usd",
            "waste_not_negative": "wasted_retry_cost_usd >= 0",
        },
        ANOMALY_MART: {
            **not_null("model", "call_date"),
            "successes_not_negative": "daily_successful_calls >= 0",
            "anomaly_needs_reliable_baseline": "NOT (is_anomaly AND baseline_unreliable)",
            "anomaly_needs_deviation": "NOT (is_anomaly AND rolling_7day_stddev IS NULL)",
        },
        RECONCILIATION_MART: {
            **not_null("total_sessions", "mismatch_rate_pct"),
            "rate_is_a_percentage": "mismatch_rate_pct BETWEEN 0 AND 100",
            "mismatches_within_sessions": "mismatched_sessions <= total_sessions",
            "all_sessions_counted": f"total_sessions = {expected_sessions:d}",
        },
    }


def check_marts(marts: Mapping[str, DataFrame], expected_sessions: int) -> DataFrame:
    """Return one row per assertion, scanning each mart once. Null comparisons count as passing."""
    results = [
        count_violations(marts[name], assertions, null_passes=True).selectExpr(
            f"{sql_text(name)} AS mart",
            "rule_no AS assertion_no",
            "rule AS assertion",
            "checked_rows AS rows_checked",
            "violating_rows AS failing_rows",
            "violating_rows = 0 AS passed",
        )
        for name, assertions in mart_assertions(expected_sessions).items()
    ]
    return reduce(DataFrame.union, results)


def require_passed(results: DataFrame) -> None:
    """Raise if the `check_marts` results contain failed assertions, listing all of them."""
    failures = [
        f"{row.mart}.{row.assertion}" for row in results.filter("NOT passed").collect()
    ]
    if failures:
        raise Refused(f"failed assertions: {', '.join(failures)}")
