"""Approximate percentiles, distinct counts and spend using sketches and hash-based sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tracecost.functions.draws import XxHashDraws
from tracecost.functions.money import COST, usd_sum
from tracecost.functions.outcomes import REAL
from tracecost.functions.times import micros_between
from tracecost.operators.spans import filter_dated_calls, with_timestamps


def approx_call_percentiles(attempts: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50/p95/p99 cost and latency of real calls; relative rank error <= 1 / accuracy."""
    latency = f"IF(end_time >= start_time, {micros_between('start_time', 'end_time')} / 1e6, NULL)"

    def summary_sql(metric: str, expr: str) -> str:
        percentiles = (
            f"percentile_approx({expr}, array(0.5D, 0.95D, 0.99D), {accuracy:d})"
        )
        return f"struct('{metric}' AS metric, count({expr}) AS value_count, {percentiles} AS points)"

    metrics = f"array({summary_sql('cost_usd', COST)}, {summary_sql('latency_seconds', 'seconds')})"
    return (
        with_timestamps(attempts.filter(REAL))
        .withColumn("seconds", F.expr(latency))
        .groupBy("model", "harness")
        .agg(F.expr(f"{metrics} AS metrics"))
        .selectExpr("model", "harness", "inline(metrics)")
        .filter("value_count > 0")
        .selectExpr(
            "* EXCEPT (points)",
            "points[0] AS p50",
            "points[1] AS p95",
            "points[2] AS p99",
        )
    )


def approx_active_tasks(attempts: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimate each model's distinct tasks per day, and its trailing 7-day tasks and runs.

    Rows are aggregated once into daily HyperLogLog sketches, which are merged for weekly counts.
    The default sketch size gives a standard error below 1%.
    """
    daily_sketches = (
        filter_dated_calls(attempts.filter(REAL))
        .groupBy("model", "call_date")
        .agg(
            F.expr("count(*) AS calls"),
            # Prefix the IDs because sketches ignore empty strings, which are valid IDs here.
            F.expr(
                f"hll_sketch_agg(concat('#', task_id), {log2_registers:d}) AS tasks"
            ),
            F.expr(f"hll_sketch_agg(concat('#', run_id), {log2_registers:d}) AS runs"),
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS later")
        .groupBy("model", F.expr("date_add(call_date, later) AS call_date"))
        .agg(
            F.expr("max(IF(later = 0, calls, NULL)) AS calls"),
            F.expr(
                "max(IF(later = 0, hll_sketch_estimate(tasks), NULL)) AS daily_tasks"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(tasks)) AS weekly_tasks"),
            F.expr("hll_sketch_estimate(hll_union_agg(runs)) AS weekly_runs"),
        )
        .filter("calls IS NOT NULL")
    )


def sampled_spend_estimate(
    attempts: DataFrame, sample_every: int = 10, seed: int = 7
) -> DataFrame:
    """Extrapolate spend per model and harness from a sample determined by attempt ID and seed."""
    is_sampled = XxHashDraws(seed).uniform("attempt_id") < 1 / sample_every
    # Unsampled attempts get a null ID, so only the sampled IDs are shuffled.
    return (
        attempts.withColumn("sampled_id", when(is_sampled, col("attempt_id")))
        .groupBy("model", "harness")
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("count(DISTINCT sampled_id) AS sampled_attempts"),
            usd_sum(where="sampled_id IS NOT NULL").alias("cost"),
        )
        .selectExpr(
            "* EXCEPT (cost)", f"DOUBLE(cost * {sample_every:d}) AS estimated_cost_usd"
        )
    )
