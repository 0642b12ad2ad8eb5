"""Queries for call timelines and spend trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracecost.operators import marts
from tracecost.operators.pricing import price
from tracecost.reports import timelines, trends
from tracecost.sources.folder import TraceFolder


def attempt_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each task's attempts chronologically, with the wait time before each attempt."""
    return timelines.attempt_timeline(TraceFolder(spark, data_dir).attempts())


def run_spend_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative spend for each run."""
    return timelines.run_spend_curve(TraceFolder(spark, data_dir).priced_attempts())


def call_limit_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spend that per-task call limits would save and the tasks they would truncate."""
    return timelines.call_limit_tradeoff(TraceFolder(spark, data_dir).priced_calls())


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed calls, with their cost and whether the task recovered."""
    data = TraceFolder(spark, data_dir)
    return timelines.failure_streaks(price(data.calls(), data.card, keep_unpriced=True))


def context_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how prompt size and cost grow with a call's position in its task."""
    return timelines.context_growth(TraceFolder(spark, data_dir).priced_calls())


def session_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each task's reported duration with the time spent in its calls."""
    return timelines.session_wall_clock(TraceFolder(spark, data_dir).calls())


def provider_load_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak concurrency, calls per minute and tokens per minute by provider."""
    return timelines.provider_load_peaks(TraceFolder(spark, data_dir).calls())


def daily_cost_per_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cost, retry cost and cost per success by model and day."""
    return marts.daily_cost_per_success(TraceFolder(spark, data_dir).priced_attempts())


def calendar_cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in daily cost per success against the preceding seven calendar days."""
    return trends.calendar_cost_anomalies(
        TraceFolder(spark, data_dir).priced_attempts()
    )


def anomaly_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the harnesses that contribute to each anomalous model-day."""
    return trends.anomaly_drivers(TraceFolder(spark, data_dir).priced_attempts())


def mismatch_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mismatch rate between task and call outcomes."""
    return trends.mismatch_rate_trend(TraceFolder(spark, data_dir).attempts())


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late sessions arrive and how far back the daily marts must be reprocessed."""
    return trends.arrival_lateness(TraceFolder(spark, data_dir).arrivals("start_time"))
