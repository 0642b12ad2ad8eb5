"""Build the three marts: cost per success, daily cost anomalies and success reconciliation.

All take priced attempts as input. Partial aggregation runs before each shuffle, so a hot model or
session does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tracecost.functions.money import cast_decimals_to_double, rounded_ratio, usd_sum
from tracecost.functions.outcomes import CALL_OK, REAL, SUCCESSFUL, SYNTHETIC
from tracecost.operators.spans import filter_dated_calls

BASELINE_ROWS = 6
MIN_BASELINE_DAYS = 3
ANOMALY_DEVIATIONS = 2
SESSION_COUNTS = ("total_sessions", "mismatched_sessions")


def cost_per_success(attempts: DataFrame) -> DataFrame:
    """Compute the cost per successful call by model and harness, with and without wasted spend."""
    return with_cost_ratios(cost_subtotals(attempts, "model", "harness"))


def cost_subtotals(attempts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the exact sums used by `cost_per_success`, grouped by ``keys``."""
    return attempts.groupBy(*keys).agg(
        usd_sum().alias("total_cost_usd"),
        usd_sum(where=SUCCESSFUL).alias("successful_cost_usd"),
        expr(f"count_if({SUCCESSFUL}) AS successful_calls"),
        expr("count(*) AS total_calls"),
        usd_sum(where=SYNTHETIC).alias("wasted_retry_cost_usd"),
    )


def with_cost_ratios(totals: DataFrame) -> DataFrame:
    """Build the cost mart from one `cost_subtotals` row per model and harness."""
    with_waste = rounded_ratio("total_cost_usd", "successful_calls")
    without_waste = rounded_ratio("successful_cost_usd", "successful_calls")
    ratios = {
        "cost_per_successful_outcome_including_waste": with_waste,
        "cost_per_successful_outcome_success_only": without_waste,
    }
    return cast_decimals_to_double(totals.withColumns(ratios))


def daily_totals(attempts: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate exact cost, retry cost, successes and attempts by model and UTC start date."""
    return (
        filter_dated_calls(attempts)
        .groupBy("model", "call_date", *extra_keys)
        .agg(
            usd_sum().alias("daily_total_cost"),
            usd_sum(where=SYNTHETIC).alias("daily_retry_cost"),
            expr(f"count_if({SUCCESSFUL}) AS daily_successful_calls"),
            expr("count(*) AS daily_attempts"),
        )
    )


def with_daily_ratio(days: DataFrame) -> DataFrame:
    """Add ``cost_per_success`` to the output of `daily_totals`; null on days with no successes."""
    ratio = rounded_ratio("daily_total_cost", "daily_successful_calls")
    return days.withColumn("cost_per_success", ratio)


def daily_cost_per_success(attempts: DataFrame) -> DataFrame:
    """Compute cost, retry cost, successes and cost per success by model and UTC date."""
    return cast_decimals_to_double(
        with_daily_ratio(daily_totals(attempts)).drop("daily_attempts")
    )


def with_baseline(days: DataFrame, lookback_rows: int) -> DataFrame:
    """Compare each day's ``cost_per_success`` with a rolling window of the model's previous rows.

    Adds ``baseline_rows``, ``baseline_days`` (rows with a non-null ratio), ``baseline_mean``,
    ``baseline_stddev`` and ``breaks_baseline``. The condition |x - mean| > k * stddev is squared
    and cross-multiplied in integer microdollars, so floating-point error never flags a day that is
    exactly on the threshold.
    """
    window = f"""OVER (PARTITION BY model ORDER BY call_date
        ROWS BETWEEN {lookback_rows} PRECEDING AND 1 PRECEDING)"""
    n = "CAST(baseline_days AS DECIMAL(4, 0))"
    scaled_variance = f"({n} * baseline_squares - baseline_sum * baseline_sum)"
    scaled_deviation = f"({n} * micro_usd - baseline_sum)"
    is_outlier = f"{scaled_deviation} * {scaled_deviation} * ({n} - 1) > {ANOMALY_DEVIATIONS**2} * {n} * {scaled_variance}"
    return (
        days.selectExpr(
            "*", "CAST(cost_per_success * 1000000 AS DECIMAL(17, 0)) AS micro_usd"
        )
        .selectExpr(
            "*",
            f"count(*) {window} AS baseline_rows",
            f"count(micro_usd) {window} AS baseline_days",
            f"sum(micro_usd) {window} AS baseline_sum",
            f"sum(micro_usd * micro_usd) {window} AS baseline_squares",
        )
        .selectExpr(
            "* EXCEPT (micro_usd, baseline_sum, baseline_squares)",
            "try_divide(DOUBLE(baseline_sum), baseline_days * 1e6) AS baseline_mean",
            f"sqrt(try_divide(DOUBLE({scaled_variance}), {n} * ({n} - 1))) / 1e6 AS baseline_stddev",
            f"coalesce({scaled_variance} > 0 AND {is_outlier}, false) AS breaks_baseline",
        )
    )


def flag_anomalies(days: DataFrame) -> DataFrame:
    """Build the anomaly mart from one row of exact totals per model and day."""
    return with_baseline(with_daily_ratio(days), BASELINE_ROWS).selectExpr(
        "model",
        "call_date",
        "DOUBLE(daily_total_cost) AS daily_total_cost",
        "daily_successful_calls",
        "DOUBLE(cost_per_success) AS cost_per_success",
        "baseline_mean AS rolling_7day_mean",
        "baseline_stddev AS rolling_7day_stddev",
        "baseline_rows AS days_in_window",
        f"breaks_baseline AND baseline_rows >= {MIN_BASELINE_DAYS} AS is_anomaly",
        f"baseline_rows < {MIN_BASELINE_DAYS} AS baseline_unreliable",
    )


def cost_anomalies(attempts: DataFrame) -> DataFrame:
    """Compute each model's daily cost per success and flag outliers against a rolling baseline.

    The baseline is the model's previous six days with calls, regardless of calendar gaps. With
    fewer than three days it is marked unreliable and no anomaly is flagged.
    """
    return flag_anomalies(daily_totals(attempts))


def session_alignment(attempts: DataFrame, *also: str) -> DataFrame:
    """Compare each session's task outcome with its real calls' outcomes, adding ``also`` aggregates.

    A session is aligned if the task and all its calls succeeded, or the task failed and no call
    succeeded. Synthetic retries are excluded because they always fail and would cause false
    mismatches.
    """
    sessions = (
        attempts.filter(REAL)
        .groupBy("task_id")
        .agg(
            expr("bool_or(success) AS session_success"),
            expr("count(*) AS total_calls"),
            expr(f"count_if({CALL_OK}) AS successful_calls"),
            *map(expr, also),
        )
    )
    is_aligned = """CASE session_success
        WHEN true THEN successful_calls = total_calls
        WHEN false THEN successful_calls = 0
        ELSE false
    END"""
    return sessions.withColumn("fully_aligned", expr(is_aligned))


def success_reconciliation(attempts: DataFrame) -> DataFrame:
    """Return a single row with the total sessions, mismatched sessions and mismatch rate."""
    return with_mismatch_rate(session_counts(attempts))


def session_counts(attempts: DataFrame) -> DataFrame:
    counts = session_alignment(attempts).selectExpr(
        "count(*)", "count_if(NOT fully_aligned)"
    )
    return counts.toDF(*SESSION_COUNTS)


def with_mismatch_rate(counts: DataFrame) -> DataFrame:
    """Build the reconciliation mart from `session_counts`; mismatches are null with no sessions."""
    mismatch_pct = (
        "try_divide(CAST(mismatched_sessions * 100 AS DECIMAL(19, 0)), total_sessions)"
    )
    return counts.selectExpr(
        "total_sessions",
        "IF(total_sessions > 0, mismatched_sessions, NULL) AS mismatched_sessions",
        f"DOUBLE(round({mismatch_pct}, 2)) AS mismatch_rate_pct",
    )
