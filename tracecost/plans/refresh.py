"""End-to-end batch pipeline, from raw files to tested marts."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tracecost import names
from tracecost.operators.retries import TABLE_POLICY, RetryPolicy
from tracecost.plans.attempts import build_attempts
from tracecost.plans.ingest import ingest_sessions
from tracecost.plans.marts import (
    build_and_test_marts,
    publish_analyst_view,
    store_marts,
)
from tracecost.quality.marts import require_passed
from tracecost.quality.stored_marts import require_current_marts
from tracecost.settings import FailureRates
from tracecost.sources.files import read_table
from tracecost.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)


def refresh_marts(warehouse: Warehouse) -> None:
    """Rebuild and test the marts. They must cover all attempts and all sessions that have calls."""
    sessions = read_table(warehouse.table(names.SESSIONS), ["call_id"])
    expected_count = sessions.filter("exists(spans, span -> span IS NOT NULL)").count()
    attempts = warehouse.table(names.ATTEMPTS).read()
    require_passed(
        build_and_test_marts(warehouse, attempts, expected_sessions=expected_count)
    )
    require_current_marts(warehouse)


def build_catalog_tables(
    spark: SparkSession,
    sessions_table: str,
    database: str,
    rates: FailureRates,
    card: DataFrame,
    *,
    policy: RetryPolicy = TABLE_POLICY,
) -> None:
    """Build the attempts, audit and mart tables and the analyst view from any sessions table.

    Objects with the same names in ``database`` are replaced. The source table is not modified.
    """
    warehouse = Warehouse(spark, database)
    source = Table(spark, sessions_table)
    build_attempts(warehouse, rates, card, sessions_table=source.name, policy=policy)
    attempts = warehouse.table(names.ATTEMPTS)
    store_marts(warehouse, attempts.read())
    publish_analyst_view(attempts, f"{database}.{names.ANALYST_VIEW}")


def refresh_warehouse(
    warehouse: Warehouse,
    source: str,
    rates: FailureRates,
    card: DataFrame,
    *,
    policy: RetryPolicy = TABLE_POLICY,
) -> None:
    """Load sessions, build attempts, then rebuild and test the marts.

    A failed stage is retried once, and a second failure aborts the run. Every stage overwrites
    its tables, so retries and restarts cannot create duplicate rows.
    """
    _run_with_retry(
        "loading sessions", lambda: ingest_sessions(warehouse, source, rates.harnesses)
    )
    _run_with_retry(
        "building attempts",
        lambda: build_attempts(warehouse, rates, card, policy=policy),
    )
    _run_with_retry("building marts", lambda: refresh_marts(warehouse))


def _run_with_retry(stage_name: str, run_stage: Callable[[], object]) -> None:
    try:
        run_stage()
    except Exception as exc:
        log.warning("%s failed and is tried once more: %s", stage_name, exc)
        run_stage()
    log.info("%s finished", stage_name)
