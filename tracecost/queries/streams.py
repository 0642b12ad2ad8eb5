"""Streaming jobs, each run until it has processed all files of its source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tracecost import names
from tracecost.functions.money import cast_decimals_to_double
from tracecost.functions.spans import span_count
from tracecost.queries.support import scratch_warehouse, with_session_sizes
from tracecost.sources.folder import (
    ARRIVALS_TABLE,
    ATTEMPTS_TABLE,
    CALLS_TABLE,
    TraceFolder,
)
from tracecost.sources.storage import create_scratch_folder
from tracecost.sources.tables import Warehouse
from tracecost.streaming import attempts, bursts, monitors, sessions
from tracecost.streaming.landing import LandingZone


def _set_up_stream(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[TraceFolder, LandingZone, Warehouse]:
    data = TraceFolder(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    return (
        data,
        LandingZone(spark, data.path(table), create_scratch_folder(spark, "progress")),
        warehouse,
    )


def stream_ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming files into a raw table and return its rows."""
    _, landing, warehouse = _set_up_stream(spark, data_dir, ARRIVALS_TABLE)
    table = warehouse.table(names.SESSIONS)
    sessions.ingest_stream(landing, table)
    return with_session_sizes(table).select(
        "arrival_id",
        "shard",
        "session_id",
        "run_id",
        "harness",
        "success",
        "span_count",
        "message_chars",
    )


def stream_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming files into a table, run a full refresh and return counts by shard."""
    _, landing, warehouse = _set_up_stream(spark, data_dir, ARRIVALS_TABLE)
    table = warehouse.table(names.SESSIONS)
    sessions.ingest_stream(landing, table)
    sessions.ingest_stream(landing, table, full_refresh=True)
    by_shard = table.read().groupBy("shard")
    return by_shard.agg(
        expr("count(*) AS stored_rows"),
        expr("count(DISTINCT session_id) AS distinct_sessions"),
        F.sum(span_count()).alias("listed_spans"),
    )


def stream_unique_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming sessions into a deduplicated table, keeping the first arrival of each."""
    _, landing, warehouse = _set_up_stream(spark, data_dir, ARRIVALS_TABLE)
    table = warehouse.table(names.SESSIONS)
    sessions.deduplicate_sessions_stream(landing, table)
    output_cols = (
        "session_id",
        "arrival_id",
        "shard",
        "arrived_at",
        "harness",
        "success",
    )
    return table.read().select(*output_cols, span_count().alias("span_count"))


def stream_build_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming sessions into a table of priced real and synthetic attempts."""
    data, landing, warehouse = _set_up_stream(spark, data_dir, ARRIVALS_TABLE)
    table = warehouse.table(names.ATTEMPTS)
    quarantine = warehouse.table(names.QUARANTINE)
    sessions.attempts_stream(landing, table, quarantine, data.rates, data.card)
    return table.read().select(
        "arrival_id",
        "span_index",
        "attempt_id",
        "model",
        "start_time",
        "is_synthetic_retry",
        "outcome_state",
        "execution_cost_usd",
    )


def stream_daily_cost_per_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the attempts into a table of each model's daily cost per success."""
    data, landing, warehouse = _set_up_stream(spark, data_dir, ATTEMPTS_TABLE)
    table = warehouse.table("daily_cost_per_success")
    monitors.daily_cost_stream(landing, table, data.card)
    return cast_decimals_to_double(table.read()).selectExpr(
        "model", "call_date", "* EXCEPT (model, call_date)"
    )


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the calls into a table of each model's failure rate over one-hour sliding windows."""
    data, landing, warehouse = _set_up_stream(spark, data_dir, CALLS_TABLE)
    table = warehouse.table("failure_alerts")
    monitors.failure_alerts_stream(landing, table, data.rates)
    return table.read().drop("window_date")


def stream_run_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the calls into a table of each run's bursts of activity."""
    data, landing, warehouse = _set_up_stream(spark, data_dir, CALLS_TABLE)
    table = warehouse.table("run_bursts")
    bursts.run_bursts_stream(landing, table, data.card)
    return cast_decimals_to_double(table.read().drop("burst_date"))


def stream_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the attempts into a table of alerts for tasks that exceed a $1 budget."""
    data, landing, warehouse = _set_up_stream(spark, data_dir, ATTEMPTS_TABLE)
    table = warehouse.table("budget_alerts")
    attempts.budget_alerts_stream(
        landing, table, warehouse.table("ledger"), data.card, 1.0
    )
    return table.read().drop("alert_date")


def stream_retry_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the attempts into a table that pairs each retry with its real call."""
    _, landing, warehouse = _set_up_stream(spark, data_dir, ATTEMPTS_TABLE)
    table = warehouse.table("retry_pairs")
    attempts.retry_pairing_stream(landing, table, warehouse.table("ledger"))
    return table.read()
