"""Report on potential savings from prompt caching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tracecost.functions.money import known
from tracecost.functions.times import MICROS_PER_SECOND, micros_between
from tracecost.operators.lookups import broadcast_if_small
from tracecost.operators.pricing import select_standard_prices
from tracecost.operators.running import with_running_by_start_time, previous_value
from tracecost.operators.spans import filter_dated_calls


def cacheable_prompt_spend(
    calls_df: DataFrame, card: DataFrame, ttl_seconds: float = 300
) -> DataFrame:
    """Compute total and cacheable input spend by model and harness.

    A call is a cache hit (counted in ``warm_calls``) if the task's previous call to the same model
    started within the cache TTL and had no more input tokens than this call. The previous call's
    input tokens are then cacheable. A shorter prompt is treated as rewritten, so it is a miss.
    Calls without a valid start time, a positive input token count or an input price are excluded.
    Duplicate calls are counted once.
    """
    valid_df = filter_dated_calls(calls_df.filter(f"{known('input_tokens')} > 0"))
    lagged_df = with_running_by_start_time(
        valid_df,
        ["task_id", "model"],
        "call_id",
        ["harness", "input_tokens"],
        earlier_start=previous_value("start_time"),
        earlier_tokens=previous_value("input_tokens"),
    )
    ttl_micros = round(ttl_seconds * MICROS_PER_SECOND)
    is_cache_hit = f"""{micros_between('earlier_start', 'start_time')} <= {ttl_micros}L
        AND earlier_tokens <= input_tokens"""
    totals_df = lagged_df.groupBy("model", "harness").agg(
        expr("count(*) AS calls"),
        expr(f"count_if({is_cache_hit}) AS warm_calls"),
        expr("DOUBLE(sum(input_tokens)) AS input_tokens"),
        expr(f"DOUBLE(sum(IF({is_cache_hit}, earlier_tokens, 0))) AS cacheable_tokens"),
    )
    prices_df = select_standard_prices(broadcast_if_small(card)).filter(
        "input_price IS NOT NULL"
    )
    return totals_df.join(prices_df, "model").selectExpr(
        *totals_df.columns,
        "input_tokens * input_price / 1e6 AS input_cost_usd",
        "cacheable_tokens * input_price / 1e6 AS cacheable_cost_usd",
    )
