"""Read-only reconciliation of the stored cost marts against the attempts table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tracecost import names
from tracecost.errors import Refused
from tracecost.functions.money import usd_sum
from tracecost.functions.outcomes import SUCCESSFUL
from tracecost.operators.spans import filter_dated_calls
from tracecost.operators.subtotals import merge_subtotals
from tracecost.overlap import run_concurrently
from tracecost.quality.costs import TOLERANCE_USD
from tracecost.sources.tables import Table, Warehouse


@dataclass(frozen=True)
class MartGrain:
    """A mart's grouping keys and the names of its cost and successful call count columns."""

    keys: tuple[str, ...]
    cost: str
    successes: str


GRAINS = {
    names.COST_MART: MartGrain(
        ("model", "harness"), "total_cost_usd", "successful_calls"
    ),
    names.ANOMALY_MART: MartGrain(
        ("model", "call_date"), "daily_total_cost", "daily_successful_calls"
    ),
}


def reconcile_mart(attempts: Table, mart: Table, grain: MartGrain) -> DataFrame:
    """Compare each group's cost and success count between the mart and the attempts table.

    Values are null on the side where a group is missing. ``reconciles`` flags matching groups.
    """
    source_df = (
        filter_dated_calls(attempts.read())
        if "call_date" in grain.keys
        else attempts.read()
    )
    source_totals = source_df.groupBy(*grain.keys).agg(
        usd_sum().cast("double").alias("attempts_cost_usd"),
        expr(f"count_if({SUCCESSFUL}) AS attempts_successes"),
    )
    mart_totals = mart.read().selectExpr(
        *grain.keys,
        f"{grain.cost} AS mart_cost_usd",
        f"{grain.successes} AS mart_successes",
    )
    match_sql = f"""mart_successes = attempts_successes
        AND abs(mart_cost_usd - attempts_cost_usd) < {TOLERANCE_USD}"""
    merged_df = merge_subtotals(
        mart_totals.unionByName(source_totals, allowMissingColumns=True), grain.keys
    )
    return merged_df.withColumn("reconciles", expr(f"({match_sql}) IS TRUE"))


def require_current_mart(attempts: Table, mart: Table, grain: MartGrain) -> None:
    """Raise if any of the mart's groups, or its total cost, differs from the attempts table."""
    diff_expr = usd_sum("mart_cost_usd") - usd_sum("attempts_cost_usd")
    comparison_df = reconcile_mart(attempts, mart, grain)
    mismatches, cost_diff = comparison_df.agg(
        expr("count_if(NOT reconciles)"), diff_expr
    ).first()
    if mismatches or abs(cost_diff) >= float(TOLERANCE_USD):
        raise Refused(
            f"{mart.name} differs from {attempts.name} in {mismatches} groups, by {cost_diff:f} USD"
        )


def require_current_marts(warehouse: Warehouse) -> None:
    """Run `require_current_mart` on both of the warehouse's cost marts."""
    check = partial(require_current_mart, warehouse.table(names.ATTEMPTS))
    steps = (
        partial(check, warehouse.table(name), grain) for name, grain in GRAINS.items()
    )
    run_concurrently(warehouse.spark, *steps)
