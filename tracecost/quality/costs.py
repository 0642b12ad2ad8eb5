"""Validate individual costs and reconcile cost totals across aggregation grains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tracecost.errors import Refused
from tracecost.functions.money import COST, known, usd_sum, usd_total
from tracecost.operators.spans import with_call_date
from tracecost.quality.rules import require_rules

TOLERANCE_USD = "0.000001"

COST_RULES = {
    "cost_is_known": f"{known(COST)} IS NOT NULL",
    "cost_is_not_negative": f"coalesce({COST} >= 0, true)",
}
_GRAINS = {
    "attempt": (),
    "model": ("model",),
    "model_harness": ("model", "harness"),
    "task": ("task_id",),
    "model_day": ("model", "call_date"),
}


def invalid_costs(calls: DataFrame) -> DataFrame:
    """Return priced calls with a missing or negative cost, labeled in a ``problem`` column."""
    problem_sql = f"CASE WHEN {known(COST)} IS NULL THEN 'missing' WHEN {COST} < 0 THEN 'negative' END"
    return calls.withColumn("problem", expr(problem_sql)).filter("problem IS NOT NULL")


def require_valid_costs(calls: DataFrame) -> None:
    """Raise if any priced call has a missing or negative cost."""
    require_rules(calls, COST_RULES, "costs")


def cost_totals(attempts: DataFrame) -> DataFrame:
    """Compute total cost at the attempt grain and at each report grain in a single scan.

    Like the daily marts, the daily grain excludes attempts with an unparseable start time, so its
    row shows how much cost those marts omit.
    """
    keys = ("model", "harness", "task_id", "call_date")
    grain_sql = """CASE
        WHEN grouping(task_id) = 0 THEN 'task'
        WHEN grouping(harness) = 0 THEN 'model_harness'
        WHEN grouping(call_date) = 0 THEN IF(call_date IS NULL, 'undated', 'model_day')
        WHEN grouping(model) = 0 THEN 'model'
        ELSE 'attempt'
    END AS grain"""
    grouped_df = (
        with_call_date(attempts)
        .groupingSets([list(columns) for columns in _GRAINS.values()], *keys)
        .agg(expr(grain_sql), expr("count(*) AS attempts"), usd_sum().alias("cost"))
    )

    agg_exprs, row_structs = [], []
    for name in _GRAINS:
        grain_filter = f"grain = '{name}'"
        agg_exprs += [
            expr(f"count_if({grain_filter}) AS {name}_groups"),
            expr(
                f"coalesce(sum(IF({grain_filter}, attempts, 0)), 0) AS {name}_attempts"
            ),
            usd_total("cost", where=grain_filter).alias(f"{name}_cost"),
        ]
        row_structs.append(f"""struct(
                '{name}' AS grain,
                {name}_{'attempts' if name == 'attempt' else 'groups'} AS group_count,
                {name}_attempts AS attempts,
                DOUBLE({name}_cost) AS total_cost_usd,
                abs({name}_cost - attempt_cost) < {TOLERANCE_USD} AS reconciles
            )""")
    return grouped_df.agg(*agg_exprs).selectExpr(
        f"inline(array({', '.join(row_structs)}))"
    )


def require_same_total(attempts: DataFrame, report: DataFrame, column: str) -> None:
    """Raise if ``column`` of a report (e.g. a stored mart) does not sum to the attempts' cost."""
    signed_costs = attempts.selectExpr(COST).union(report.selectExpr(f"-{column}"))
    (difference,) = signed_costs.agg(usd_sum()).first()
    if abs(difference) >= float(TOLERANCE_USD):
        raise Refused(
            f"{column} differs from the cost of the attempts by {-difference:f} USD"
        )
