"""Reports over time-ordered calls within a task, run or provider.

Duplicate rows are counted once. All reports use `with_running_aggregates`, which handles skew by
splitting very large tasks or runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, lit, map_from_arrays

from tracecost.functions.money import (
    COST,
    cast_decimals_to_double,
    known,
    or_zero,
    usd_sum,
    usd_total,
)
from tracecost.functions.outcomes import CALL_FAILED, SOLVED, SYNTHETIC, outcome_state
from tracecost.functions.times import MICROS_PER_SECOND, micros_between, utc_date
from tracecost.operators.repeats import deduplicate
from tracecost.operators.running import (
    preceding_max,
    with_running_by_start_time,
    running_row_number,
    previous_value,
    running_sum,
    running_usd,
    with_running_aggregates,
)
from tracecost.operators.slices import Slices
from tracecost.operators.spans import filter_dated_calls

CALL_LIMITS = (5, 10, 25, 50, 100)
_LOAD_METRICS = ("in_flight", "calls_per_minute", "tokens_per_minute")


def attempt_timeline(attempts: DataFrame) -> DataFrame:
    """Number each task's attempts by start time and add the wait since the previous one ended."""
    ordered = with_running_by_start_time(
        attempts.withColumn("outcome_state", outcome_state()),
        ["task_id"],
        "attempt_id",
        ["end_time", SYNTHETIC, "outcome_state"],
        attempt_no=running_row_number(),
        previous_end=previous_value("end_time"),
    )
    return ordered.selectExpr(
        "task_id",
        "attempt_no",
        "attempt_id",
        "start_time",
        "end_time",
        SYNTHETIC,
        "outcome_state",
        f"{micros_between('previous_end', 'start_time')} AS wait_micros",
    )


def run_spend_curve(attempts: DataFrame) -> DataFrame:
    """Return each run's cumulative spend after every attempt."""

    def select_run_attempts(df: DataFrame) -> DataFrame:
        run_attempts = filter_dated_calls(df.filter("run_id IS NOT NULL"))
        return run_attempts.select("run_id", "attempt_id", "start_time", COST)

    slices = Slices.plan(
        attempts, ["run_id"], ["start_time", "attempt_id"], select_run_attempts
    )
    aggregates = {"attempt_no": running_row_number(), "running_cost_usd": running_usd()}
    curve = with_running_aggregates(
        select_run_attempts(attempts), slices, aggregates, drop_copies=True
    )
    return curve.selectExpr("run_id", "attempt_no", "* EXCEPT (run_id, attempt_no)")


def call_limit_tradeoff(
    calls: DataFrame, limits: Sequence[int] = CALL_LIMITS
) -> DataFrame:
    """Compute the savings and truncated solved tasks for each per-task call limit, by harness."""
    numbered = with_running_by_start_time(
        calls,
        ["task_id", "harness"],
        "call_id",
        [f"{SOLVED} AS solved", COST],
        call_no=running_row_number(),
    )
    savings = [usd_sum(where=f"call_no > {limit:d}") for limit in limits]
    tasks = numbered.groupBy("harness", "task_id").agg(
        expr("count(*) AS calls"),
        expr("bool_or(solved) AS solved"),
        usd_sum().alias("cost"),
        map_from_arrays(lit(list(limits)), array(*savings)).alias("savings"),
    )
    tradeoff = (
        tasks.selectExpr("*", "explode(savings) AS (call_limit, saved)")
        .groupBy("harness", "call_limit")
        .agg(
            expr("count(*) AS tasks"),
            expr("count_if(solved) AS solved_tasks"),
            expr("count_if(calls > call_limit) AS cut_tasks"),
            expr("count_if(calls > call_limit AND solved) AS cut_solved_tasks"),
            usd_total("cost").alias("total_cost_usd"),
            usd_total("saved").alias("saved_cost_usd"),
        )
    )
    return cast_decimals_to_double(tradeoff)


def failure_streaks(calls: DataFrame) -> DataFrame:
    """Find streaks of two or more consecutive failed calls, with their cost and recovery status.

    Include unpriced calls with a null cost; omitting them would produce incorrect streaks.
    """
    numbered = with_running_by_start_time(
        calls,
        ["task_id"],
        "call_id",
        [f"{CALL_FAILED} AS failed", COST],
        call_no=running_row_number(),
        successes=running_sum("INT(NOT failed)"),
        follows_failure=previous_value("failed"),
    ).filter("failed OR follows_failure")
    # Gaps and islands: the prior success count groups each streak with the success that ends it.
    streaks = numbered.groupBy("task_id", expr("successes - INT(NOT failed)")).agg(
        expr("min(call_no) AS first_call_no"),
        expr("min_by(call_id, call_no) AS first_call_id"),
        expr("count_if(failed) AS streak_calls"),
        usd_sum(where="failed").alias("cost"),
        expr(f"bool_or(failed AND {COST} IS NULL) AS unpriced"),
        expr("bool_or(NOT failed) AS recovered"),
    )
    return streaks.filter("streak_calls >= 2").selectExpr(
        "task_id",
        "first_call_no",
        "first_call_id",
        "streak_calls",
        "IF(unpriced, NULL, DOUBLE(cost)) AS streak_cost_usd",
        "recovered",
    )


def context_growth(calls: DataFrame) -> DataFrame:
    """Return mean cost, input tokens and token growth by harness and call number within a task."""
    numbered = with_running_by_start_time(
        calls,
        ["task_id", "harness"],
        "call_id",
        [f"{known('input_tokens')} AS tokens", COST],
        call_no=running_row_number(),
        previous_tokens=previous_value("tokens"),
    )
    return numbered.groupBy("harness", "call_no").agg(
        expr("count(*) AS calls"),
        (usd_sum().cast("double") / count("*")).alias("mean_cost_usd"),
        expr("avg(tokens) AS mean_input_tokens"),
        expr("avg(tokens - previous_tokens) AS mean_token_growth"),
    )


def session_wall_clock(calls: DataFrame) -> DataFrame:
    """Compare each task's reported duration with the elapsed time and busy time of its calls."""
    ordered = with_running_by_start_time(
        calls,
        ["task_id"],
        "call_id",
        [
            "IF(end_time >= start_time, end_time, NULL) AS timed_end",
            f"{known('execution_time')} AS execution_time",
        ],
        covered_until=preceding_max("timed_end"),
    )
    # Count only the time after all earlier calls have ended, so overlaps are not double-counted.
    non_overlap_start = "least(greatest(start_time, covered_until), timed_end)"
    non_overlap_micros = micros_between(non_overlap_start, "timed_end")
    first_start = "min(IF(timed_end IS NULL, NULL, start_time))"
    tasks = ordered.groupBy("task_id").agg(
        expr("count(*) AS calls"),
        expr("count(timed_end) AS timed_calls"),
        expr("max(execution_time) AS execution_time"),
        expr(f"{micros_between(first_start, 'max(timed_end)')} AS coverage_micros"),
        expr(f"sum({non_overlap_micros}) AS busy_micros"),
        expr(f"sum({micros_between('start_time', 'timed_end')}) AS summed_micros"),
    )
    coverage_share = (
        "IF(execution_time > 0, coverage_micros / 1e6 / execution_time, NULL)"
    )
    return tasks.withColumn("coverage_share", expr(coverage_share))


def _build_load_deltas(calls: DataFrame) -> DataFrame:
    """Emit three load deltas per distinct call: at its start, its end and start plus one minute."""
    intervals = deduplicate(
        filter_dated_calls(calls),
        "provider",
        "call_id",
        "unix_micros(start_time) AS starts",
        "unix_micros(greatest(start_time, end_time)) AS ends",
        f"{or_zero('input_tokens')} + {or_zero('output_tokens')} AS tokens",
    )
    return intervals.selectExpr(
        "provider",
        f"""stack(3,
            starts, 1, 1, 1, tokens,
            ends, 0, -1, 0, 0D,
            starts + {60 * MICROS_PER_SECOND}, 0, 0, -1, -tokens
        ) AS (moment, started, {', '.join(_LOAD_METRICS)})""",
    )


def provider_load_peaks(calls: DataFrame) -> DataFrame:
    """Return each provider's daily peak in-flight calls, calls per minute and tokens per minute.

    Each metric is a running sum of deltas (a sweep line), which avoids a self-join on calls.
    """
    slices = Slices.plan(calls, ["provider"], ["moment"], _build_load_deltas)
    # If no provider is skewed, deduplication and the running sums can share a single shuffle.
    deltas = _build_load_deltas(
        calls if slices.are_needed else calls.repartition("provider")
    )
    if slices.has_hot_ties:
        sums = (expr(f"sum({name}) AS {name}") for name in ("started", *_LOAD_METRICS))
        deltas = deltas.groupBy("provider", "moment").agg(*sums)
    peaks = {
        f"peak_{metric}": running_sum(metric, with_ties=True)
        for metric in _LOAD_METRICS
    }
    return (
        with_running_aggregates(deltas, slices, peaks)
        .filter("started > 0")
        .groupBy(
            "provider", expr(f"{utc_date('timestamp_micros(moment)')} AS call_date")
        )
        .agg(
            expr("sum(started) AS calls"),
            *(expr(f"max({name}) AS {name}") for name in peaks),
        )
    )
