"""Commands that run a single data quality check on files or a table, for use in a scheduler."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame

from tracecost.cli.context import (
    EXPECTED_ROWS,
    SOURCE,
    WAREHOUSE,
    Context,
    argument,
    command,
)
from tracecost.functions.money import COST
from tracecost.operators.pricing import price
from tracecost.operators.spans import flatten_spans
from tracecost.quality import costs, coverage, retries, sessions, stored_marts
from tracecost.sources.files import read_stage
from tracecost.sources.schemas import SESSION_RECORD_SCHEMA


def _read_flat_calls(job: Context, source: str, *fields: str) -> DataFrame:
    """Read the source as one row per call, flattening it if it contains nested sessions."""
    df = read_stage(job.spark, source, fields)
    return flatten_spans(df, fields) if "spans" in df.columns else df


@command(SOURCE)
def check_coverage(job: Context, options: Namespace) -> None:
    """Fail if a harness or model in sessions or calls is missing a failure rate or a price."""
    coverage.require_coverage(
        _read_flat_calls(job, options.source, "model"), job.rates, job.card
    )


@command(SOURCE)
def check_costs(job: Context, options: Namespace) -> None:
    """Fail if any stored or computed cost in sessions or calls is null or negative."""
    calls_df = _read_flat_calls(
        job, options.source, "model", "input_tokens", "output_tokens"
    )
    if COST not in calls_df.columns:
        calls_df = price(calls_df, job.card, keep_unpriced=True)
    costs.require_valid_costs(calls_df)


@command(SOURCE)
def check_retry_timing(job: Context, options: Namespace) -> None:
    """Fail if a retry is missing timestamps or its original call, or does not end before it."""
    retries.require_retry_timing(read_stage(job.spark, options.source))


@command(
    SOURCE,
    argument("--key", "the column that identifies a row", default="session_id"),
    argument(
        "--columns",
        "default: those of a session",
        nargs="+",
        default=SESSION_RECORD_SCHEMA.names,
    ),
    EXPECTED_ROWS,
)
def check_grain(job: Context, options: Namespace) -> None:
    """Fail on a column mismatch (shard is optional) or a null or duplicate key."""
    df = read_stage(job.spark, options.source)
    expected_columns = {*options.columns, *{"shard"} & set(df.columns)}
    sessions.require_schema_and_grain(
        df, expected_columns, options.key, options.expected_rows
    )


@command(
    argument("sessions", "nested session shards"),
    argument("calls", "their flat call files"),
)
def check_conservation(job: Context, options: Namespace) -> None:
    """Fail if the call files do not contain one row per span in the source sessions."""
    sessions_df = read_stage(job.spark, options.sessions, ["call_id"])
    sessions.require_matching_span_counts(
        sessions_df, read_stage(job.spark, options.calls)
    )


@command(
    argument("attempts", "priced attempts"),
    argument("report", "a mart or report made from them"),
    argument("--column", "the report's cost column", default="total_cost_usd"),
)
def check_totals(job: Context, options: Namespace) -> None:
    """Fail if a report's total cost does not reconcile with the attempts."""
    attempts_df, report_df = (
        read_stage(job.spark, path) for path in (options.attempts, options.report)
    )
    costs.require_same_total(attempts_df, report_df, options.column)


@command(WAREHOUSE)
def check_marts(job: Context, options: Namespace) -> None:
    """Fail if any group in a stored cost mart does not reconcile with the attempts table."""
    stored_marts.require_current_marts(job.warehouse)


COMMANDS = (
    check_coverage,
    check_costs,
    check_retry_timing,
    check_grain,
    check_conservation,
    check_totals,
    check_marts,
)
