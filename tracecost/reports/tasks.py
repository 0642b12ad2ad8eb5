"""Spend reports per task and per run. Per-model reports split a task across the models it uses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tracecost.functions.money import cast_decimals_to_double, ratio, usd_sum, usd_total
from tracecost.functions.outcomes import SOLVED, SYNTHETIC
from tracecost.operators.running import running_row_number, with_running_aggregates
from tracecost.operators.slices import Slices
from tracecost.operators.spans import with_timestamps
from tracecost.sources.storage import materialize


def _task_measures() -> list[Column]:
    return [
        expr("count(*) AS attempts"),
        usd_sum().alias("total_cost_usd"),
        usd_sum(where=SYNTHETIC).alias("retry_cost_usd"),
        expr(f"bool_or({SOLVED}) AS solved"),
    ]


def _task_totals(attempts: DataFrame, *keys: str) -> DataFrame:
    return attempts.groupBy(*keys, "task_id").agg(*_task_measures())


def _solve_rates(attempts: DataFrame, *keys: str) -> DataFrame:
    return (
        _task_totals(attempts, *keys)
        .groupBy(*keys)
        .agg(
            expr("count(*) AS tasks"),
            expr("count_if(solved) AS solved_tasks"),
            usd_total("total_cost_usd").alias("total_cost_usd"),
        )
        .withColumn("solve_rate", ratio("solved_tasks", "tasks"))
    )


def cost_per_solved_task(attempts: DataFrame) -> DataFrame:
    """Return cost per solved task by model and harness, including unsolved task and retry spend."""
    pair_stats = _solve_rates(attempts, "model", "harness")
    return cast_decimals_to_double(pair_stats).withColumn(
        "cost_per_solved_task", ratio("total_cost_usd", "solved_tasks")
    )


def cost_success_frontier(attempts: DataFrame) -> DataFrame:
    """Flag the model and harness pairs on each benchmark's Pareto frontier of cost and solve rate.

    Two window functions avoid a self-join: a pair is on the frontier if no pair at the same or
    lower cost has a higher solve rate, and no pair at the same or higher solve rate costs less.
    """
    best_rate = "max(solve_rate) OVER (PARTITION BY benchmark ORDER BY cost_per_task)"
    best_cost = (
        "min(cost_per_task) OVER (PARTITION BY benchmark ORDER BY solve_rate DESC)"
    )
    pair_stats = _solve_rates(attempts, "benchmark", "model", "harness").selectExpr(
        "* EXCEPT (solved_tasks, total_cost_usd)",
        "total_cost_usd / tasks AS cost_per_task",
    )
    on_frontier = (
        f"solve_rate = {best_rate} AND cost_per_task = {best_cost} AS on_frontier"
    )
    return cast_decimals_to_double(pair_stats.selectExpr("*", on_frontier))


def costliest_tasks(attempts: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` tasks by cost per model and harness, to find runaway sessions."""
    # Spark also applies the rank limit before the shuffle, so a skewed key shuffles few rows.
    rank = "row_number() OVER (PARTITION BY model, harness ORDER BY total_cost_usd DESC, task_id)"
    ranked = _task_totals(attempts, "model", "harness").selectExpr(
        "model", "harness", f"{rank} AS cost_rank", "* EXCEPT (model, harness)"
    )
    return cast_decimals_to_double(ranked.filter(f"cost_rank <= {count:d}"))


def run_cost_summary(attempts: DataFrame) -> DataFrame:
    """Summarize each run's tasks, solved tasks, models, spend, retry cost and time range."""
    task_model_totals = (
        with_timestamps(attempts)
        .groupBy("run_id", "task_id", "model")
        .agg(
            *_task_measures(),
            expr("min(start_time) AS first_start"),
            expr("max(end_time) AS last_end"),
        )
    )
    runs = task_model_totals.groupBy("run_id").agg(
        expr("count(DISTINCT task_id) AS tasks"),
        expr("count(DISTINCT task_id) FILTER (WHERE solved) AS solved_tasks"),
        expr("count(DISTINCT model) AS models"),
        expr("sum(attempts) AS attempts"),
        usd_total("total_cost_usd").alias("total_cost_usd"),
        usd_total("retry_cost_usd").alias("retry_cost_usd"),
        expr("min(first_start) AS first_start"),
        expr("max(last_end) AS last_end"),
    )
    cost_per_solve = ratio("total_cost_usd", "solved_tasks").alias(
        "cost_per_solved_task"
    )
    return cast_decimals_to_double(runs).select(
        *runs.columns[:-2], cost_per_solve, "first_start", "last_end"
    )


def spend_concentration(attempts: DataFrame, bands: int = 100) -> DataFrame:
    """Bucket tasks into equal-sized bands by descending cost, with the cumulative share of spend.

    Ranks are exact. The global ranking uses a constant partition key, which
    `with_running_aggregates` splits like any other hot key.
    """
    costs = attempts.groupBy("task_id").agg(
        usd_sum().alias("cost"), expr("0 AS ranking")
    )
    tasks = materialize(costs, "task-costs")
    slices = Slices.plan(tasks, ["ranking"], ["-cost", "task_id"])
    ranked = with_running_aggregates(tasks, slices, {"place": running_row_number()})
    band = f"INT({bands:d} * (place - 1) DIV {max(tasks.count(), 1)}L + 1) AS band"
    totals = ranked.groupBy("ranking", expr(band)).agg(
        expr("count(*) AS tasks"),
        usd_total("cost").alias("band_cost_usd"),
        expr("min(cost) AS min_task_cost_usd"),
        expr("max(cost) AS max_task_cost_usd"),
    )
    share = ratio(
        "sum(band_cost_usd) OVER (PARTITION BY ranking ORDER BY band)",
        "sum(band_cost_usd) OVER (PARTITION BY ranking)",
    )
    return cast_decimals_to_double(
        totals.withColumn("cumulative_share", share).drop("ranking")
    )
