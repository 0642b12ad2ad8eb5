"""Spend totals, rankings and billing statements computed from priced attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tracecost.functions.money import (
    COST,
    cast_decimals_to_double,
    known,
    or_zero,
    ratio,
    usd_sum,
)
from tracecost.functions.outcomes import CALL_FAILED, REAL, SUCCESSFUL, SYNTHETIC
from tracecost.functions.times import micros_between
from tracecost.operators.pairing import join_retries_to_calls
from tracecost.operators.spans import with_call_date
from tracecost.operators.subtotals import outer_join_totals, with_subtotals


def cost_summary(attempts: DataFrame) -> DataFrame:
    """Return a single row with total spend and the share spent on synthetic retries."""
    totals = attempts.agg(
        expr("count(*) AS attempts"),
        usd_sum().alias("total_cost_usd"),
        usd_sum(where=SYNTHETIC).alias("synthetic_cost_usd"),
    )
    synthetic_pct = "coalesce(try_divide(100 * synthetic_cost_usd, total_cost_usd), 0) AS synthetic_pct"
    return cast_decimals_to_double(totals).selectExpr("*", synthetic_pct)


def cost_by(attempts: DataFrame, *keys: str) -> DataFrame:
    """Return the attempt count and exact decimal cost, grouped by ``keys``."""
    return attempts.groupBy(*keys).agg(
        expr("count(*) AS attempts"), usd_sum().alias("total_cost_usd")
    )


def models_by_cost(attempts: DataFrame) -> DataFrame:
    """Rank models by total spend, including retries."""
    # The unpartitioned window has one row per priced model, so the rate card bounds its size.
    rank = "row_number() OVER (ORDER BY total_cost_usd DESC, model) AS cost_rank"
    return cast_decimals_to_double(cost_by(attempts, "model").selectExpr("*", rank))


def top_cost_groups(attempts: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` model and harness pairs by total spend."""
    pair_totals = attempts.groupBy("model", "harness").agg(
        usd_sum().alias("total_cost_usd"),
        usd_sum(where=SYNTHETIC).alias("wasted_retry_cost_usd"),
        expr(f"count_if({SUCCESSFUL}) AS successful_calls"),
    )
    top_pairs = pair_totals.orderBy(desc("total_cost_usd"), "model", "harness").limit(
        count
    )
    rank = (
        "row_number() OVER (ORDER BY total_cost_usd DESC, model, harness) AS cost_rank"
    )
    return cast_decimals_to_double(top_pairs.selectExpr(rank, "*"))


def spend_by_outcome(attempts: DataFrame) -> DataFrame:
    """Break down spend per model and harness into retries, failed calls and successful calls.

    Successful calls are further split by whether their task was solved, unsolved or ungraded.
    """
    conditions = {
        "retry_usd": SYNTHETIC,
        "failed_call_usd": f"{REAL} AND {CALL_FAILED}",
        "solved_task_usd": f"{SUCCESSFUL} AND success",
        "unsolved_task_usd": f"{SUCCESSFUL} AND NOT success",
        "ungraded_task_usd": f"{SUCCESSFUL} AND success IS NULL",
    }
    breakdown = (
        attempts.groupBy("model", "harness")
        .agg(
            *(
                usd_sum(where=condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn("total_cost_usd", expr(" + ".join(conditions)))
        .withColumn("productive_share", ratio("solved_task_usd", "total_cost_usd"))
    )
    return cast_decimals_to_double(breakdown)


def provider_spend_statement(attempts: DataFrame) -> DataFrame:
    """Aggregate tokens and spend by UTC month, provider and model, with subtotals.

    Synthetic retry cost is reported separately because providers do not bill for it.
    """
    line_items = (
        with_call_date(attempts)
        .groupBy(expr("trunc(call_date, 'MONTH') AS bill_month"), "provider", "model")
        .agg(
            expr(f"count_if({REAL}) AS real_calls"),
            expr(f"sum(IF({REAL}, {or_zero('input_tokens')}, 0)) AS input_tokens"),
            expr(f"sum(IF({REAL}, {or_zero('output_tokens')}, 0)) AS output_tokens"),
            usd_sum(where=REAL).alias("real_cost_usd"),
            usd_sum(where=SYNTHETIC).alias("retry_cost_usd"),
        )
    )
    return cast_decimals_to_double(
        with_subtotals(line_items, ["bill_month", "provider", "model"])
    )


def prompt_size_profile(calls: DataFrame) -> DataFrame:
    """Profile cost, failures and characters per token by model, tool availability and prompt size.

    Prompts are bucketed by the number of digits in their length.
    """
    size_bucket = "IF(input_message_length > 0, length(STRING(input_message_length)), 0) AS size_digits"
    has_sizes = f"input_message_length > 0 AND {known('input_tokens')} > 0"
    total_chars = f"sum(IF({has_sizes}, input_message_length, NULL))"
    total_tokens = f"sum(IF({has_sizes}, input_tokens, NULL))"
    profile = calls.groupBy("model", "has_tool_definitions", expr(size_bucket)).agg(
        expr("count(*) AS calls"),
        expr(f"count_if({CALL_FAILED}) AS failed_calls"),
        usd_sum().alias("total_cost_usd"),
        ratio(total_chars, total_tokens).alias("chars_per_token"),
    )
    return cast_decimals_to_double(profile)


def repeated_attempts_overcount(attempts: DataFrame) -> DataFrame:
    """Measure how much duplicate attempts inflate row counts and spend per model and harness."""
    attempt_counts = attempts.groupBy("model", "harness", "attempt_id", COST).count()
    overcount = attempt_counts.groupBy("model", "harness").agg(
        expr("sum(count) AS row_count"),
        expr("count(*) AS distinct_attempts"),
        expr("count_if(count > 1) AS repeated_attempts"),
        usd_sum().alias("distinct_cost_usd"),
        usd_sum(f"{COST} * (count - 1)").alias("surplus_cost_usd"),
    )
    return cast_decimals_to_double(overcount)


def retry_overhead_by_error(attempts: DataFrame) -> DataFrame:
    """Aggregate the cost and time overhead of retries by model and error type.

    Lead time is the interval from a retry's start to its real call's start. Include unpriced
    attempts with a null cost: they are not reported, but a priced retry may need to join to one.
    """
    lead_time = micros_between("start_time", "real_start")
    overhead = (
        join_retries_to_calls(attempts, "model", "error_type", "start_time", COST)
        .filter(f"{COST} IS NOT NULL")
        .withColumn("lead_micros", expr(f"IF({lead_time} > 0, {lead_time}, NULL)"))
        .groupBy("model", "error_type")
        .agg(
            expr("count(*) AS retries"),
            usd_sum().alias("retry_cost_usd"),
            expr("count(lead_micros) AS timed_retries"),
            expr("sum(DOUBLE(lead_micros)) / 1e6 AS total_lead_seconds"),
            expr("max(lead_micros) / 1e6 AS max_lead_seconds"),
        )
    )
    return cast_decimals_to_double(overhead)


def shard_summary(sessions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Summarize sessions, attempts and spend per shard, including sessions with no calls."""
    session_counts = sessions.groupBy("shard").agg(expr("count(*) AS sessions"))
    spend = attempts.groupBy("shard").agg(
        expr(f"count_if({REAL}) AS real_calls"),
        expr(f"count_if({SYNTHETIC}) AS synthetic_retries"),
        usd_sum().alias("total_cost_usd"),
        usd_sum(where=SYNTHETIC).alias("retry_cost_usd"),
    )
    return cast_decimals_to_double(outer_join_totals(session_counts, spend, "shard"))
