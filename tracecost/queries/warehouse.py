"""Warehouse jobs: session ingestion, attempt and mart builds, and incremental loads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from tracecost import names
from tracecost.functions.spans import span_count
from tracecost.operators.marts import SESSION_COUNTS
from tracecost.operators.spans import LIGHT_FIELDS
from tracecost.plans import attempts, increments, ingest, marts, refresh
from tracecost.plans.deliveries import IncrementalWarehouse
from tracecost.queries.support import (
    quality_gated,
    scratch_warehouse,
    with_session_sizes,
)
from tracecost.sources import schemas
from tracecost.sources.files import read_raw
from tracecost.sources.folder import ARRIVALS_TABLE, SESSIONS, TraceFolder
from tracecost.sources.frames import create_broadcastable_df
from tracecost.sources.storage import HadoopPath
from tracecost.sources.tables import Table

log = logging.getLogger(__name__)


def _create_constrained_sessions(data: TraceFolder) -> Table:
    """Create a table of the accepted sessions, with constraints enforced on subsequent writes."""
    warehouse = scratch_warehouse(data.spark)
    table = warehouse.table(names.SESSIONS)
    table.replace(data.sessions())
    table.keep_constraints(
        ingest.store_known_harnesses(warehouse, data.rates.harnesses)
    )
    return table


@quality_gated(
    """session_id string, run_id string, harness string, benchmark string, success boolean,
    agent_cost double, span_count bigint, message_chars bigint"""
)
def ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sessions into a table with constraints and return the stored rows."""
    data = TraceFolder(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    ingest.ingest_sessions(warehouse, data.path(SESSIONS), data.rates.harnesses)
    return with_session_sizes(warehouse.table(names.SESSIONS))


@quality_gated(
    """attempt_id string, call_id string, task_id string, run_id string, trace_id string,
    harness string, benchmark string, success boolean, model string, provider string,
    start_time timestamp, end_time timestamp, status_code int, input_tokens bigint,
    output_tokens bigint, is_synthetic_retry boolean, outcome_state string,
    execution_cost_usd double"""
)
def build_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the table of priced real and synthetic attempts and its audit table."""
    data = TraceFolder(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    sessions_uri = HadoopPath(spark, data.path(SESSIONS)).uri()
    spark.catalog.createTable(
        warehouse.table(names.SESSIONS).name,
        sessions_uri,
        schema=schemas.SESSIONS_SCHEMA,
    )
    attempts.build_attempts(warehouse, data.rates, data.card)
    return warehouse.table(names.ATTEMPTS).read()


@quality_gated(
    """model string, harness string, total_cost_usd double, successful_cost_usd double,
    successful_calls bigint, total_calls bigint, wasted_retry_cost_usd double,
    cost_per_successful_outcome_including_waste double,
    cost_per_successful_outcome_success_only double"""
)
def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline from raw sessions to tested marts and return the cost mart."""
    data = TraceFolder(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    refresh.refresh_warehouse(warehouse, data.path(SESSIONS), data.rates, data.card)
    return warehouse.table(names.COST_MART).read()


def calibration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each call's rates, retry probability and sampling value to the audit table."""
    data = TraceFolder(spark, data_dir)
    table = scratch_warehouse(spark).table(names.AUDIT)
    calls_df = data.session_calls("call_id", "attempt_id", "model")
    attempts.store_calibration_audit(table, calls_df, data.rates)
    return table.read()


def quarantine_bad_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price valid incoming calls, quarantine invalid ones and return the union of both tables."""
    data = TraceFolder(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    attempts.quarantine_bad_calls(
        warehouse, data.arrivals(*LIGHT_FIELDS), data.rates, data.card
    )
    accepted_df = warehouse.table(names.ACCEPTED_CALLS).read()
    all_calls_df = accepted_df.unionByName(
        warehouse.table(names.QUARANTINE).read(), allowMissingColumns=True
    )
    return all_calls_df.select(
        "arrival_id",
        "span_index",
        "call_id",
        "model",
        "reject_reason",
        "execution_cost_usd",
    )


def _build_stored_mart(
    data: TraceFolder, name: str, card: DataFrame | None = None
) -> DataFrame:
    warehouse = scratch_warehouse(data.spark)
    return marts.store_marts(warehouse, data.attempts(), card=card, only=[name])[name]


def cost_per_success_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the mart of cost per successful call by model and harness."""
    data = TraceFolder(spark, data_dir)
    return _build_stored_mart(data, names.COST_MART, data.card)


def cost_anomalies_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise daily cost per success and its baseline, returning rows by model and date."""
    data = TraceFolder(spark, data_dir)
    return _build_stored_mart(data, names.ANOMALY_MART, data.card).orderBy(
        "model", "call_date"
    )


def success_reconciliation_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the mart of mismatch rates between task outcomes and real call outcomes."""
    return _build_stored_mart(TraceFolder(spark, data_dir), names.RECONCILIATION_MART)


def build_and_test_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the three marts and return the results of their assertions."""
    data = TraceFolder(spark, data_dir)
    results_df = marts.build_and_test_marts(
        scratch_warehouse(spark), data.attempts(), card=data.card
    )
    return results_df.drop("assertion")


def analyst_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the priced attempts and read them through the restricted analyst view."""
    data = TraceFolder(spark, data_dir)
    table = scratch_warehouse(spark).table(names.ATTEMPTS)
    table.replace(marts.price_for_marts(data.attempts(), data.card))
    view_name = table.beside("for_analysts").name
    marts.publish_analyst_view(table, view_name)
    return spark.table(view_name)


def guarded_session_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming files that satisfy all constraints and report the result per file."""
    data = TraceFolder(spark, data_dir)
    table = _create_constrained_sessions(data)
    validation_df = ingest.guarded_append(table, data.arrivals())
    appended_counts_df = (
        table.read().filter("arrival_id IS NOT NULL").groupBy("shard").count()
    )
    return appended_counts_df.join(validation_df, "shard", "right").selectExpr(
        "shard",
        "offered_rows",
        "session_id_not_null AS null_session_ids",
        "run_id_not_null AS null_run_ids",
        "harness_known_value AS unknown_harnesses",
        "accepted",
        "coalesce(count, 0) AS stored_rows",
    )


def register_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try twice to register constraints on accepted and incoming sessions, to check idempotency."""
    data = TraceFolder(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    constraints = ingest.store_known_harnesses(warehouse, data.rates.harnesses)
    records = []
    for table_name in (SESSIONS, ARRIVALS_TABLE):
        table = warehouse.table(table_name)
        table.replace(read_raw(spark, data.path(table_name)))
        checked_rows = table.read().count()
        first_results = ingest.register_constraints(table, constraints)
        second_results = ingest.register_constraints(table, constraints)
        records += [
            {
                "table_name": table_name,
                "constraint_name": constraint_name,
                "checked_rows": checked_rows,
                "violating_rows": first_results[constraint_name].violating_rows,
                "first_try": first_results[constraint_name].outcome,
                "second_try": second_results[constraint_name].outcome,
            }
            for constraint_name in constraints
        ]
    schema_ddl = """table_name string, constraint_name string, checked_rows bigint,
        violating_rows bigint, first_try string, second_try string"""
    return create_broadcastable_df(spark, records, schema_ddl)


def merge_new_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a calls table from the accepted sessions and insert only new incoming calls."""
    data = TraceFolder(spark, data_dir)
    table = scratch_warehouse(spark).table(names.CALLS)
    increments.initialize_calls_table(table, data.sessions(*LIGHT_FIELDS))
    increments.merge_new_calls(table, data.arrivals(*LIGHT_FIELDS))
    return table.read().select(
        "call_id",
        "task_id",
        "harness",
        "success",
        "model",
        "status_code",
        "input_tokens",
        "output_tokens",
        "arrival_id",
    )


def upsert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid incoming record for each session into the sessions table."""
    data = TraceFolder(spark, data_dir)
    table = _create_constrained_sessions(data)
    rejected_count = increments.upsert_sessions(table, data.arrivals()).count()
    if rejected_count:
        log.warning(
            "%d deliveries break a constraint and were kept out", rejected_count
        )
    return table.read().select(
        "session_id",
        "run_id",
        "harness",
        "success",
        "score",
        span_count().alias("span_count"),
        "arrival_id",
        expr("coalesce(row_state, 'kept') AS row_state"),
    )


def incremental_daily_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily cost table from the accepted sessions and merge in the incoming sessions."""
    data = TraceFolder(spark, data_dir)
    daily_costs = increments.DailyCosts(scratch_warehouse(spark), data.card)
    daily_costs.start(data.sessions(*increments.DAILY_FIELDS))
    daily_costs.fold_in(data.arrivals(*increments.DAILY_FIELDS))
    return daily_costs.read()


def refresh_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply incoming sessions incrementally to the attempts and marts, then summarise the marts."""
    data = TraceFolder(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    incremental_warehouse = IncrementalWarehouse(warehouse, data.rates, data.card)
    incremental_warehouse.start(data.sessions())
    incremental_warehouse.apply(data.arrivals())
    costs_df, anomalies_df, reconciliation_df = (
        warehouse.table(name).read() for name in marts.MARTS
    )
    day_counts_df = anomalies_df.groupBy("model").agg(
        expr("count(*) AS model_days"), expr("count_if(is_anomaly) AS anomaly_days")
    )
    return costs_df.join(day_counts_df, "model", "left").select(
        "model",
        "harness",
        "total_calls",
        "successful_calls",
        "total_cost_usd",
        "wasted_retry_cost_usd",
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("model_days", "anomaly_days")
        ),
        *(
            reconciliation_df.agg(F.max(name)).scalar().alias(name)
            for name in SESSION_COUNTS
        ),
    )
