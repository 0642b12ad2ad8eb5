"""Build and test the data marts, and publish the analyst view."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tracecost import names
from tracecost.functions.outcomes import outcome_state
from tracecost.operators import marts
from tracecost.operators.pricing import price
from tracecost.overlap import run_concurrently
from tracecost.quality.coverage import describe_coverage_gaps
from tracecost.quality.marts import check_marts
from tracecost.sources.frames import create_broadcastable_df
from tracecost.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

MARTS = {
    names.COST_MART: marts.cost_per_success,
    names.ANOMALY_MART: marts.cost_anomalies,
    names.RECONCILIATION_MART: marts.success_reconciliation,
}

# Exposes cost and outcome; excludes token counts, timestamps and trace details.
ANALYST_COLUMNS = (
    "task_id",
    "run_id",
    "harness",
    "benchmark",
    "model",
    "provider",
    "outcome_state",
    "execution_cost_usd",
    "is_synthetic_retry",
)


def price_for_marts(attempts: DataFrame, card: DataFrame) -> DataFrame:
    """Add cost and outcome columns to unpriced attempts, dropping those with no model price."""
    return price(attempts, card).withColumn("outcome_state", outcome_state())


def _warn_unpriced_models(attempts: DataFrame, card: DataFrame) -> None:
    gaps = describe_coverage_gaps(attempts, card=card)
    if gaps:
        log.warning("left out for lack of a price: %s", gaps)


def store_marts(
    warehouse: Warehouse,
    attempts: DataFrame,
    *,
    card: DataFrame | None = None,
    only: Sequence[str] = tuple(MARTS),
) -> dict[str, DataFrame]:
    """Rebuild the marts, overwriting data and schema, and return the stored marts by name.

    Pass a rate ``card`` if the attempts are not priced yet. Models missing from it are excluded
    from the cost marts with a warning. The reconciliation mart does not use cost, so it still
    counts their sessions.
    """
    priced_df = attempts if card is None else price_for_marts(attempts, card)

    def write_mart(name: str) -> None:
        source_df = attempts if name == names.RECONCILIATION_MART else priced_df
        warehouse.table(name).replace(MARTS[name](source_df))

    steps = [partial(write_mart, name) for name in only]
    if card is not None:
        steps.append(partial(_warn_unpriced_models, attempts, card))
    run_concurrently(warehouse.spark, *steps)
    return {name: warehouse.table(name).read() for name in only}


def build_and_test_marts(
    warehouse: Warehouse,
    attempts: DataFrame,
    *,
    card: DataFrame | None = None,
    expected_sessions: int | None = None,
) -> DataFrame:
    """Run `store_marts`, then evaluate all assertions on the stored tables and return the results.

    ``expected_sessions`` defaults to the distinct task count of the attempts. Failures are only
    logged; pass the results to `require_passed` to raise on them.
    """
    stored_marts = store_marts(warehouse, attempts, card=card)
    if expected_sessions is None:
        expected_sessions = attempts.select("task_id").distinct().count()
    checks_df = check_marts(stored_marts, expected_sessions)
    results = checks_df.collect()
    for failure in (row for row in results if not row.passed):
        log.error(
            "%s: %d rows fail %s", failure.mart, failure.failing_rows, failure.assertion
        )
    return create_broadcastable_df(
        warehouse.spark, (row.asDict() for row in results), checks_df.schema
    )


def publish_analyst_view(attempts: Table, view_name: str) -> None:
    """Create or replace a catalog view of `ANALYST_COLUMNS` over the table's current data.

    To restrict access to the other columns, grant analysts access to the view only.
    """
    query = f"SELECT {', '.join(ANALYST_COLUMNS)} FROM {attempts.name}"
    attempts.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
