"""Spend reports by finish reason, tool use and span subtree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, expr

from tracecost.functions.messages import finish_reasons, tool_names
from tracecost.functions.money import (
    COST,
    cast_decimals_to_double,
    token_cost_sql,
    usd_sum,
)
from tracecost.functions.spans import span_field_sql
from tracecost.operators.forest import subtree_batches
from tracecost.operators.lookups import is_small
from tracecost.operators.pricing import select_complete_prices, price
from tracecost.operators.spans import flatten_spans
from tracecost.reports.prices import USAGE_FIELDS

# Call fields required by each report.
FINISH_FIELDS = (*USAGE_FIELDS, "output_token_limit", "finish_reasons")
TOOL_FIELDS = (*USAGE_FIELDS, "output_messages")
SUBTREE_FIELDS = (*USAGE_FIELDS, "call_id", "parent_span_id")

_SUBTREE_SCHEMA = """session_id string, call_id string, depth bigint, own_cost_usd double,
    subtree_calls bigint, subtree_cost_usd double"""


def finish_reason_spend(calls: DataFrame) -> DataFrame:
    """Aggregate priced calls by model and finish reason.

    A call with multiple finish reasons is counted under each one.
    """
    spend = (
        calls.withColumn(
            "finish_reason", explode_outer(finish_reasons("finish_reasons"))
        )
        .groupBy("model", "finish_reason")
        .agg(
            expr("count(*) AS calls"),
            expr("sum(coalesce(output_tokens, 0)) AS output_tokens"),
            usd_sum().alias("total_cost_usd"),
            expr("count_if(output_tokens >= output_token_limit) AS calls_at_limit"),
        )
    )
    return cast_decimals_to_double(spend)


def tool_call_spend(calls: DataFrame) -> DataFrame:
    """Aggregate spend by harness and tool, splitting each call's cost evenly across its tool uses.

    Calls with no tool use get a null ``tool_name``, so a harness's rows sum to its total spend.
    """
    tool_uses = calls.withColumn("tools", tool_names("output_messages")).selectExpr(
        "harness", COST, "tools", "posexplode_outer(tools) AS (use_no, tool_name)"
    )
    # Tool names are sorted, so repeated uses of a tool within a call are adjacent.
    is_repeat_use = "coalesce(get(tools, use_no - 1) = tool_name, false)"
    return tool_uses.groupBy("harness", "tool_name").agg(
        expr("count(tool_name) AS tool_uses"),
        expr(f"count_if(NOT {is_repeat_use}) AS calls"),
        expr(f"sum({COST} / greatest(size(tools), 1)) AS attributed_cost_usd"),
    )


def span_subtree_costs(sessions: DataFrame, card: DataFrame) -> DataFrame:
    """Return each call's depth in the span tree and its cost including all descendants.

    Parent links stay within a session and each session is one row, so no shuffle is needed when the
    rate card is small. Unpriced calls are kept at zero cost to preserve parent-child links.
    """
    price_spans = _price_spans_inline if is_small(card) else _price_spans_by_join
    return price_spans(sessions, card).mapInArrow(subtree_batches, _SUBTREE_SCHEMA)


def _price_spans_by_join(sessions: DataFrame, card: DataFrame) -> DataFrame:
    calls = flatten_spans(sessions, SUBTREE_FIELDS).filter("call_id IS NOT NULL")
    call_struct = f"struct(call_id, parent_span_id, coalesce({COST}, 0) AS cost)"
    return (
        price(calls, card, keep_unpriced=True)
        .groupBy(col("task_id").alias("session_id"))
        .agg(
            expr(
                f"sort_array(collect_list(struct(span_index, {call_struct} AS item))).item AS calls"
            )
        )
    )


def _price_spans_inline(sessions: DataFrame, card: DataFrame) -> DataFrame:
    entries = "collect_list(struct(model, struct(input_price, output_price)))"
    price_map = (
        select_complete_prices(card).selectExpr(f"map_from_entries({entries})").scalar()
    )
    model_prices = f"try_element_at(prices, {span_field_sql('model')})"
    cost_sql = token_cost_sql(
        f"{model_prices}.input_price",
        f"{model_prices}.output_price",
        input_tokens=span_field_sql("input_tokens"),
        output_tokens=span_field_sql("output_tokens"),
    )
    calls_sql = f"""transform(
        filter(spans, span -> span.span_id IS NOT NULL),
        span -> struct(
            span.span_id AS call_id,
            span.parent_span_id AS parent_span_id,
            coalesce({cost_sql}, 0) AS cost
        )
    ) AS calls"""
    return sessions.withColumn("prices", price_map).selectExpr("session_id", calls_sql)
