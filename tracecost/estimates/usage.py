"""Estimate the cost of calls with missing token usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tracecost.functions.draws import is_holdout
from tracecost.functions.money import known
from tracecost.operators.lookups import broadcast_if_small
from tracecost.operators.pricing import select_standard_prices
from tracecost.operators.repeats import deduplicate
from tracecost.operators.slices import join_null_safe
from tracecost.sources.storage import materialize

MIN_CALLS_PER_REGRESSION = 20

# Tokenizers differ by model, and tool definitions add tokens not reflected in the message length.
_REGRESSION_KEYS = ("model", "has_tool_definitions")
_INPUT_LENGTH_SQL = "IF(input_message_length > 0, input_message_length, NULL)"


def _fit_regressions(train_df: DataFrame) -> DataFrame:
    """Regress input tokens on message length (OLS): overall, by model, and by model and tools."""
    regression_sql = f"""struct(
        regr_slope(input_tokens, {_INPUT_LENGTH_SQL}) AS slope,
        regr_intercept(input_tokens, {_INPUT_LENGTH_SQL}) AS intercept,
        avg(input_tokens) AS mean
    ) AS line"""
    depth_sql = " + ".join(f"(1 - grouping({key}))" for key in _REGRESSION_KEYS)
    regressions = train_df.rollup(*_REGRESSION_KEYS).agg(
        expr(f"{depth_sql} AS depth"), expr("count(*) AS calls"), expr(regression_sql)
    )
    return regressions.filter(f"calls >= {MIN_CALLS_PER_REGRESSION} OR depth = 0")


def impute_missing_usage(calls: DataFrame, card: DataFrame) -> DataFrame:
    """Predict each distinct call's input tokens from message length and estimate unreported cost.

    Each call uses the most specific regression with enough training data. Calls without recorded
    messages fall back to the mean token count of that regression's group.
    """
    tokens_sql = f"{known('input_tokens')} AS input_tokens"
    flagged = calls.withColumn("is_holdout", is_holdout("task_id"))
    columns = (
        "call_id",
        tokens_sql,
        "is_holdout",
        "input_message_length",
        *_REGRESSION_KEYS,
    )
    unique_calls = materialize(deduplicate(flagged, *columns), "call-usage")
    train_df = unique_calls.filter("NOT is_holdout AND input_tokens IS NOT NULL")
    regressions = materialize(_fit_regressions(train_df), "usage-lines")

    joined = unique_calls.join(
        select_standard_prices(broadcast_if_small(card)), "model", "left"
    )
    for depth in (1, 2):
        join_keys = _REGRESSION_KEYS[:depth]
        group_fits = regressions.filter(f"depth = {depth}").selectExpr(
            *join_keys, f"line AS line_{depth}"
        )
        joined = join_null_safe(
            joined, broadcast_if_small(group_fits), join_keys, "left"
        )
    global_fit = regressions.filter("depth = 0").select("line").scalar()
    prediction_sql = f"line.intercept + line.slope * {_INPUT_LENGTH_SQL}"
    return (
        joined.withColumn("line", coalesce("line_2", "line_1", global_fit))
        .withColumn(
            "predicted", expr(f"greatest(coalesce({prediction_sql}, line.mean), 0)")
        )
        .selectExpr(
            "call_id",
            "input_tokens",
            "is_holdout",
            "predicted AS predicted_input_tokens",
            "IF(input_tokens IS NULL, predicted / 1e6 * input_price, 0) AS hidden_cost_usd",
        )
    )
