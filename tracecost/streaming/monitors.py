"""Incrementally maintained aggregates over streaming calls.

Calls can arrive arbitrarily late, so no window could ever be evicted from executor state. These jobs
therefore keep no executor state and merge each batch's subtotals into the stored daily aggregates.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window

from tracecost.functions.outcomes import CALL_FAILED
from tracecost.functions.times import utc_date
from tracecost.operators.lookups import broadcast_if_small
from tracecost.operators.marts import daily_totals, with_daily_ratio
from tracecost.operators.pricing import price
from tracecost.operators.spans import filter_dated_calls
from tracecost.settings import FailureRates
from tracecost.sources import schemas
from tracecost.sources.days import merge_daily_subtotals
from tracecost.sources.tables import Table
from tracecost.streaming.landing import MicroBatch, LandingZone


def daily_cost_stream(landing: LandingZone, table: Table, card: DataFrame) -> None:
    """Maintain each model's daily cost per success in exact decimals, including late attempts."""

    def merge_batch(batch: MicroBatch) -> None:
        subtotals = daily_totals(batch.rows).drop("daily_attempts")
        merge_daily_subtotals(
            table, subtotals, "call_date", ["model"], batch.id, with_daily_ratio
        )

    attempts = price(landing.read(schemas.ATTEMPTS_SCHEMA), card).select(
        "model", "start_time", "status_code", "is_synthetic_retry", "execution_cost_usd"
    )
    landing.drain(attempts, merge_batch, table)


def count_failures_by_window(calls: DataFrame) -> DataFrame:
    """Count calls and failures per model in one-hour windows that slide every 15 minutes."""
    return (
        filter_dated_calls(calls.filter("model IS NOT NULL"))
        .groupBy("model", window("start_time", "1 hour", "15 minutes"))
        .agg(
            expr("count(*) AS calls"), expr(f"count_if({CALL_FAILED}) AS failed_calls")
        )
        .selectExpr("model", "window.start AS window_start", "calls", "failed_calls")
    )


def with_alerts(
    windows: DataFrame, rates: FailureRates, min_calls: int = 20, margin: float = 0.05
) -> DataFrame:
    """Add ``failure_rate`` and ``is_alert`` to the output of `count_failures_by_window`.

    A window triggers an alert if it has at least ``min_calls`` calls and its failure rate exceeds
    the configured rate by more than ``margin``.
    """
    configured_rates = broadcast_if_small(rates.models).selectExpr(
        "model", "failure_rate AS configured"
    )
    # Compare as decimals so that a window exactly at the threshold does not trigger an alert.
    threshold = (
        f"CAST(configured AS DECIMAL(16, 14)) + CAST({margin} AS DECIMAL(16, 14))"
    )
    return windows.join(configured_rates, "model", "left").selectExpr(
        *windows.columns,
        "failed_calls / calls AS failure_rate",
        f"(calls >= {min_calls:d} AND failed_calls > ({threshold}) * calls) IS TRUE AS is_alert",
    )


def failure_alerts_stream(
    landing: LandingZone, table: Table, rates: FailureRates
) -> None:
    """Maintain a table of sliding-window failure counts, flagged by `with_alerts`."""

    def merge_batch(batch: MicroBatch) -> None:
        subtotals = count_failures_by_window(batch.rows).selectExpr(
            "*", f"{utc_date('window_start')} window_date"
        )
        keys = ["model", "window_start"]
        add_alerts = partial(with_alerts, rates=rates)
        merge_daily_subtotals(
            table, subtotals, "window_date", keys, batch.id, add_alerts
        )

    calls = landing.read(schemas.CALLS_SCHEMA).select(
        "model", "start_time", "status_code"
    )
    landing.drain(calls, merge_batch, table)
