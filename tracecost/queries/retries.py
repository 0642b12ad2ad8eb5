"""Queries that generate synthetic retries and report on their calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracecost.operators import pairing, retries
from tracecost.quality.coverage import require_coverage
from tracecost.queries.support import quality_gated
from tracecost.reports import calibration
from tracecost.sources.folder import TraceFolder


def synthetic_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a preceding failed attempt for each call in a deterministic, calibrated sample."""
    data = TraceFolder(spark, data_dir)
    return retries.synthetic_retries(data.calls(), data.rates).select(
        "attempt_id",
        "call_id",
        "task_id",
        "harness",
        "model",
        "start_time",
        "end_time",
        "status_code",
        "status_message",
        "input_tokens",
        "output_tokens",
        "input_message_length",
        "output_message_length",
    )


@quality_gated(
    """attempt_id string, call_id string, task_id string, harness string, model string,
    start_time timestamp, end_time timestamp, original_start_time timestamp, status_code bigint,
    status_message string, input_tokens double, output_tokens double, is_synthetic_retry boolean,
    error_type string"""
)
def inject_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add synthetic retries to the flattened calls, using the same sampling as the table build."""
    data = TraceFolder(spark, data_dir)
    require_coverage(data.calls(), data.rates)
    return retries.inject_retries(data.calls(), data.rates)


def file_calibration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's rates, retry probability and CRC-32 sampling value in the file stages."""
    data = TraceFolder(spark, data_dir)
    return retries.calibration_audit(
        data.calls(), data.rates, retries.FILE_POLICY.draws
    )


def pair_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct retry to the start time of its real call."""
    attempts_df = TraceFolder(spark, data_dir).attempts()
    return pairing.join_retries_to_calls(
        attempts_df, "start_time AS retry_start", "end_time AS retry_end"
    )


def injection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise real and synthetic attempt counts and the retry rate, by shard and overall."""
    data = TraceFolder(spark, data_dir)
    return calibration.injection_summary(data.attempts(), data.rates)


def drift_by_harness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected retry rates by harness."""
    data = TraceFolder(spark, data_dir)
    return calibration.drift_by_harness(data.attempts(), data.rates)


def drift_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected retry rates by model."""
    data = TraceFolder(spark, data_dir)
    return calibration.drift_by_model(data.attempts(), data.rates)


def drift_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's drift from the expected retry rate and its statistical significance."""
    data = TraceFolder(spark, data_dir)
    return calibration.drift_by_shard(data.attempts(), data.rates)


def error_type_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each harness's retries are uniformly distributed across error types."""
    return calibration.error_type_spread(TraceFolder(spark, data_dir).attempts())


def retry_hash_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the calls and cost of the CRC-32 and xxHash64 retry samples."""
    data = TraceFolder(spark, data_dir)
    return calibration.retry_hash_comparison(data.calls(), data.rates, data.card)


def retry_formula_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected retry spend under three calibration formulas."""
    data = TraceFolder(spark, data_dir)
    return calibration.retry_formula_sensitivity(data.calls(), data.rates, data.card)


def observed_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed failure rates by harness, by model and by both."""
    data = TraceFolder(spark, data_dir)
    return calibration.observed_failure_rates(data.calls(), data.rates)
