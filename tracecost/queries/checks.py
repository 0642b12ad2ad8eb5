"""Data quality checks that return their results as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracecost.operators import marts
from tracecost.operators.pricing import price
from tracecost.operators.spans import with_time_state
from tracecost.quality import costs, coverage, retries, sessions
from tracecost.quality.profile import column_profile
from tracecost.quality.rules import count_violations
from tracecost.sources.files import read_raw
from tracecost.sources.folder import ARRIVALS_TABLE, SESSIONS, TraceFolder


def retry_timing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retries that lack timestamps or a matching real call, or do not end before that call."""
    return retries.find_retry_timing_violations(TraceFolder(spark, data_dir).attempts())


def session_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each session's task outcome with the outcomes of its real calls."""
    return marts.session_alignment(TraceFolder(spark, data_dir).attempts())


def key_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the configuration covers each incoming harness and model."""
    data = TraceFolder(spark, data_dir)
    return coverage.key_coverage(data.arrival_calls("model"), data.rates, data.card)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct harnesses and models in the attempts, with row and session counts."""
    return coverage.distinct_keys(TraceFolder(spark, data_dir).attempts())


def unmapped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that must be configured before incoming sessions can pass validation."""
    data = TraceFolder(spark, data_dir)
    return coverage.find_unmapped_keys(
        data.arrival_calls("model"), data.rates, data.card
    )


def session_constraints_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming sessions that violate each constraint, without writing any data."""
    data = TraceFolder(spark, data_dir)
    return count_violations(
        data.arrivals(), sessions.session_constraints(data.rates.harnesses)
    )


def session_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both session tables have the expected columns and one row per session."""
    data = TraceFolder(spark, data_dir)

    def check_table(table_name: str) -> DataFrame:
        results_df = sessions.check_schema_and_grain(
            read_raw(spark, data.path(table_name))
        )
        return results_df.selectExpr(f"'{table_name}' AS table_name", "*")

    return check_table(SESSIONS).union(check_table(ARRIVALS_TABLE))


def span_conservation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile span counts with flattened call counts for each incoming file."""
    return sessions.span_conservation(TraceFolder(spark, data_dir).arrivals("call_id"))


def cost_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that spend sums to the same total at every grain."""
    return costs.cost_totals(TraceFolder(spark, data_dir).priced_attempts())


def invalid_costs_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming calls whose computed cost is missing or negative."""
    data = TraceFolder(spark, data_dir)
    calls_df = data.arrival_calls("call_id", "model", "input_tokens", "output_tokens")
    return costs.invalid_costs(price(calls_df, data.card, keep_unpriced=True)).select(
        "arrival_id", "span_index", "call_id", "model", "execution_cost_usd", "problem"
    )


def parse_call_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming call times into UTC timestamps and durations, flagging invalid values."""
    calls_df = TraceFolder(spark, data_dir).arrival_calls(
        "call_id", "start_time", "end_time"
    )
    return with_time_state(
        calls_df.select("arrival_id", "span_index", "call_id", "start_time", "end_time")
    )


def attempt_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, ranges and variation per column for real and synthetic attempts."""
    return column_profile(TraceFolder(spark, data_dir).attempts())
