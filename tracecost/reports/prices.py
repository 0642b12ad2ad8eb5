"""Reports that check the rate card against revisions, price tiers, providers and reported costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from tracecost.functions.money import (
    COST,
    cast_decimals_to_double,
    known,
    or_zero,
    ratio,
    token_cost,
    usd_sum,
)
from tracecost.functions.spans import span_field_sql, sum_over_spans
from tracecost.operators.lookups import broadcast_if_small
from tracecost.operators.pricing import (
    select_complete_prices,
    join_prices,
    price,
    price_periods,
    select_standard_prices,
)
from tracecost.operators.spans import flatten_keeping_sessions
from tracecost.sources.schemas import LONG_INPUT_PRICE_COL, LONG_OUTPUT_PRICE_COL

LONG_CONTEXT_TOKENS = 200_000
# Call fields required by the reports that read nested sessions.
USAGE_FIELDS = ("model", "input_tokens", "output_tokens")
# Below this threshold, input and output token counts are too collinear to fit separate prices.
_MIN_INDEPENDENCE = 1e-6


def rate_card_impact(
    attempts: DataFrame, card: DataFrame, price_changes: DataFrame
) -> DataFrame:
    """Compare spend per model and harness under the rate card and the latest price revisions."""
    usage = attempts.groupBy("model", "harness").agg(
        expr("count(*) AS attempts"),
        expr(f"sum({or_zero('input_tokens')}) AS input_tokens"),
        expr(f"sum({or_zero('output_tokens')}) AS output_tokens"),
    )
    latest_prices = (
        price_periods(price_changes)
        .filter("effective_until IS NULL")
        .selectExpr(
            "model",
            "change_id",
            "input_price AS new_input",
            "output_price AS new_output",
        )
    )
    new_cost = token_cost(
        "coalesce(new_input, input_price)", "coalesce(new_output, output_price)"
    )
    return (
        join_prices(usage, card, keep_unpriced=True)
        .join(latest_prices, "model", "left")
        .withColumns({"old_cost_usd": token_cost(), "new_cost_usd": new_cost})
        .select(
            "model", "harness", "attempts", "change_id", "old_cost_usd", "new_cost_usd"
        )
        .withColumn("cost_ratio", ratio("new_cost_usd", "old_cost_usd"))
    )


def long_context_pricing(
    attempts: DataFrame, card: DataFrame, threshold: int = LONG_CONTEXT_TOKENS
) -> DataFrame:
    """Compare spend per model and harness under flat and tiered long-context pricing."""
    prices = select_complete_prices(
        broadcast_if_small(card),
        f"{known(LONG_INPUT_PRICE_COL)} AS long_input",
        f"{known(LONG_OUTPUT_PRICE_COL)} AS long_output",
    )
    is_long = f"{or_zero('input_tokens')} > {threshold:d}"
    comparison = (
        attempts.join(prices, "model")
        .withColumns(
            {"flat": token_cost(), "long": token_cost("long_input", "long_output")}
        )
        .groupBy("model", "harness")
        .agg(
            expr("count(*) AS attempts"),
            expr(f"count_if({is_long}) AS long_attempts"),
            usd_sum("flat").alias("flat_cost_usd"),
            usd_sum(f"IF({is_long}, coalesce(long, flat), flat)").alias(
                "tiered_cost_usd"
            ),
        )
    )
    return cast_decimals_to_double(comparison)


def provider_billing_check(attempts: DataFrame, card: DataFrame) -> DataFrame:
    """Aggregate priced attempts by model and provider, flagging mismatches with the rate card."""
    billed = attempts.groupBy("model", "provider").agg(
        expr("count(*) AS attempts"), usd_sum().alias("total_cost_usd")
    )
    joined = billed.join(
        card.selectExpr("model", "provider AS card_provider"), "model"
    ).selectExpr(
        "model",
        "provider",
        "card_provider",
        "coalesce(provider = card_provider, false) AS same_provider",
        "attempts",
        "total_cost_usd",
    )
    cost_share = ratio(
        "total_cost_usd", "sum(total_cost_usd) OVER (PARTITION BY model)"
    )
    return cast_decimals_to_double(joined.withColumn("model_cost_share", cost_share))


def reported_vs_computed_cost(sessions: DataFrame, card: DataFrame) -> DataFrame:
    """Compare each session's self-reported cost and tokens with totals computed from its calls.

    The values may differ because the source applies its own prices.
    """
    calls = price(
        flatten_keeping_sessions(sessions, USAGE_FIELDS), card, keep_unpriced=True
    )
    missing_usage = "is_call AND (input_tokens IS NULL OR output_tokens IS NULL)"
    all_priced = expr(f"NOT bool_or(is_call AND {COST} IS NULL)")
    totals = calls.groupBy("session_id", "agent_cost", "total_tokens").agg(
        expr("count_if(is_call) AS calls"),
        expr(f"count_if({missing_usage}) AS calls_without_usage"),
        expr(
            "sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0)) AS span_tokens"
        ),
        when(all_priced, usd_sum()).alias("computed_cost_usd"),
    )
    cost_ratio = f"IF({known('agent_cost')} > 0, computed_cost_usd / agent_cost, NULL)"
    return cast_decimals_to_double(totals).withColumn("cost_ratio", expr(cost_ratio))


def implied_token_prices(sessions: DataFrame, card: DataFrame) -> DataFrame:
    """Estimate prices per million tokens from the self-reported costs of single-model sessions.

    Fits least squares without an intercept, solving the normal equations from five sums per model.
    """
    calls_sql = "filter(spans, span -> span IS NOT NULL)"
    usage = (
        sessions.filter(f"{known('agent_cost')} > 0")
        .select(
            expr(
                f"array_distinct(transform({calls_sql}, span -> {span_field_sql('model')})) AS used"
            ),
            (sum_over_spans(span_field_sql("input_tokens")) / 1e6).alias("x"),
            (sum_over_spans(span_field_sql("output_tokens")) / 1e6).alias("y"),
            expr("agent_cost AS c"),
        )
        .selectExpr("explode(IF(size(used) = 1, used, NULL)) AS model", "x", "y", "c")
        .filter("model IS NOT NULL")
    )
    moments = usage.groupBy("model").agg(
        expr("count(*) AS sessions"),
        *(expr(f"sum({a} * {b}) AS {a}{b}") for a, b in ("xx", "xy", "yy", "xc", "yc")),
    )
    determinant = f"IF(xx * yy - xy * xy > {_MIN_INDEPENDENCE} * xx * yy, xx * yy - xy * xy, NULL)"
    return moments.join(select_standard_prices(card), "model", "left").selectExpr(
        "model",
        "sessions",
        f"(xc * yy - yc * xy) / {determinant} AS implied_input_price",
        f"(yc * xx - xc * xy) / {determinant} AS implied_output_price",
        "input_price AS card_input_price",
        "output_price AS card_output_price",
    )
