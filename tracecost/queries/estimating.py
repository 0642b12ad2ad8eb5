"""Queries for approximate aggregates, fitted models and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracecost.estimates import (
    clusters,
    forecast,
    intervals,
    joint_rates,
    outcomes,
    sketches,
    usage,
)
from tracecost.sources.folder import TraceFolder


def approx_call_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of latency and cost for real calls."""
    return sketches.approx_call_percentiles(
        TraceFolder(spark, data_dir).priced_attempts()
    )


def approx_active_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week distinct counts of tasks and runs."""
    return sketches.approx_active_tasks(TraceFolder(spark, data_dir).attempts())


def sampled_spend_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate spend from a deterministic 10% sample of attempts."""
    return sketches.sampled_spend_estimate(
        TraceFolder(spark, data_dir).priced_attempts()
    )


def cost_per_success_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for cost per success by model and harness."""
    return intervals.cost_per_success_intervals(
        TraceFolder(spark, data_dir).priced_attempts()
    )


def joint_failure_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit joint failure rates that match both observed marginals."""
    return joint_rates.joint_failure_rate_fit(TraceFolder(spark, data_dir).calls())


def call_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and predict each call's failure probability."""
    return outcomes.call_failure_model(TraceFolder(spark, data_dir).calls())


def early_task_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each session's success probability from its first three calls."""
    data = TraceFolder(spark, data_dir)
    return outcomes.early_task_success_model(data.sessions(*outcomes.EARLY_FIELDS))


def impute_missing_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing input tokens from message length and estimate the unreported spend."""
    data = TraceFolder(spark, data_dir)
    return usage.impute_missing_usage(data.calls(), data.card)


def task_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tasks into five usage profiles."""
    return clusters.task_usage_clusters(TraceFolder(spark, data_dir).calls())


def daily_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each model's daily spend for the next week, with lower and upper bounds."""
    return forecast.daily_spend_forecast(TraceFolder(spark, data_dir).priced_attempts())
