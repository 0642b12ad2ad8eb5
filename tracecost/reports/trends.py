"""Daily time series reports that extend the anomaly and reconciliation marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tracecost.functions.money import cast_decimals_to_double, ratio, usd_total
from tracecost.functions.times import instant, micros_between, utc_date
from tracecost.operators import marts
from tracecost.operators.spans import with_timestamps
from tracecost.sources.storage import materialize

DAYS_PER_WEEK = 7
LATE_AFTER_SECONDS = 86_400


def calendar_cost_anomalies(attempts: DataFrame) -> DataFrame:
    """Flag anomalies in daily cost per successful call against the previous seven calendar days.

    Gaps between a model's active dates are filled with zero totals.
    """
    next_date = "lead(call_date) OVER (PARTITION BY model ORDER BY call_date)"
    gap_filled = (
        marts.daily_totals(attempts)
        .selectExpr(
            "*", f"coalesce(datediff({next_date}, call_date), 1) AS days_to_next"
        )
        .selectExpr("*", "explode(sequence(0, days_to_next - 1)) AS later")
        .selectExpr(
            "model",
            "date_add(call_date, later) AS call_date",
            "IF(later = 0, daily_total_cost, 0) AS daily_total_cost",
            "IF(later = 0, daily_successful_calls, 0) AS daily_successful_calls",
        )
    )
    flagged = marts.with_baseline(
        marts.with_daily_ratio(gap_filled), DAYS_PER_WEEK
    ).selectExpr(
        "* EXCEPT (baseline_rows, breaks_baseline)",
        f"breaks_baseline AND baseline_days >= {marts.MIN_BASELINE_DAYS} AS is_anomaly",
    )
    return cast_decimals_to_double(flagged)


def anomaly_drivers(attempts: DataFrame) -> DataFrame:
    """Rank harnesses by absolute deviation from baseline cost for each anomalous model and date."""
    daily_by_harness = materialize(
        marts.daily_totals(attempts, "harness"), "harness-days"
    )
    daily_by_model = daily_by_harness.groupBy("model", "call_date").agg(
        usd_total("daily_total_cost").alias("daily_total_cost"),
        expr("sum(daily_successful_calls) AS daily_successful_calls"),
    )
    anomalies = marts.flag_anomalies(daily_by_model).filter("is_anomaly")
    baselines = anomalies.select("model", "call_date", "rolling_7day_mean")
    harness_costs = daily_by_harness.join(baselines, ["model", "call_date"]).selectExpr(
        "model",
        "call_date",
        "harness",
        "daily_attempts AS attempts",
        "daily_successful_calls AS successful_calls",
        "DOUBLE(daily_total_cost) AS total_cost_usd",
        "daily_successful_calls * rolling_7day_mean AS expected_cost_usd",
    )
    rank = """row_number() OVER (
        PARTITION BY model, call_date
        ORDER BY abs(total_cost_usd - expected_cost_usd) DESC, harness
    )"""
    return harness_costs.withColumn("driver_rank", expr(rank))


def mismatch_rate_trend(attempts: DataFrame) -> DataFrame:
    """Return the session mismatch rate by start date, with the rate for the previous seven days."""
    start_date = f"{utc_date('min(start_time)')} AS began"
    daily_counts = (
        marts.session_alignment(with_timestamps(attempts), start_date)
        .filter("began IS NOT NULL")
        .groupBy("began")
        .agg(
            expr("count(*) AS sessions"),
            expr("count_if(NOT fully_aligned) AS mismatched"),
        )
    )
    # Each day contributes to its own totals and to the trailing totals of the next seven days.
    return (
        daily_counts.selectExpr("*", f"explode(sequence(0, {DAYS_PER_WEEK})) AS later")
        .groupBy(expr("date_add(began, later) AS session_date"))
        .agg(
            expr("sum(IF(later = 0, sessions, 0)) AS total_sessions"),
            expr("sum(IF(later = 0, mismatched, 0)) AS mismatched_sessions"),
            expr("sum(IF(later > 0, sessions, 0)) AS prior_sessions"),
            expr("sum(IF(later > 0, mismatched, 0)) AS prior_mismatched"),
        )
        .filter("total_sessions > 0")
        .withColumn(
            "mismatch_rate_pct", ratio("100 * mismatched_sessions", "total_sessions")
        )
        .withColumn("prior_rate_pct", ratio("100 * prior_mismatched", "prior_sessions"))
        .drop("prior_sessions", "prior_mismatched")
    )


def arrival_lateness(arrivals: DataFrame) -> DataFrame:
    """Summarize late-arriving data by arrival date, including the daily mart dates it affects."""
    start_times = arrivals.selectExpr(
        "arrived_at",
        f"transform(spans.start_time, text -> {instant('text')}) AS starts",
    )
    call_dates = f"array_distinct(transform(starts, start -> {utc_date('start')}))"
    # Each arrival explodes to one row per call date, so count only its first row.
    is_first_row = "coalesce(date_no, 0) = 0"
    return (
        start_times.selectExpr(
            f"{utc_date('arrived_at')} AS arrival_date",
            f"{micros_between('array_max(starts)', 'arrived_at')} / 1e6 AS delay",
            f"{call_dates} AS dates",
        )
        .selectExpr(
            "arrival_date", "delay", "posexplode_outer(dates) AS (date_no, call_date)"
        )
        .groupBy("arrival_date")
        .agg(
            expr(f"count_if({is_first_row}) AS arrivals"),
            expr(f"count_if({is_first_row} AND delay IS NULL) AS undated_arrivals"),
            expr(
                f"count_if({is_first_row} AND delay > {LATE_AFTER_SECONDS}) AS late_arrivals"
            ),
            expr("max(delay) AS max_delay_seconds"),
            expr("min(call_date) AS oldest_call_date"),
            expr("count(DISTINCT call_date) AS call_dates"),
        )
    )
