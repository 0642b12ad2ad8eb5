"""Queries that run the file-based pipeline stages, individually or end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracecost.operators import spans
from tracecost.plans import file_stages
from tracecost.queries.support import quality_gated
from tracecost.reports.spend import shard_summary
from tracecost.sources.folder import ATTEMPTS_TABLE, CALLS_TABLE, SESSIONS, TraceFolder
from tracecost.sources.storage import create_scratch_folder


def extract_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten incoming spans into calls, with arrival ID, index, parent and both model names."""
    extra_cols = ("arrival_id", "span_index", "parent_span_id", *spans.BOTH_MODEL_NAMES)
    arrivals_df = TraceFolder(spark, data_dir).arrivals(
        *spans.LIGHT_FIELDS, "parent_span_id"
    )
    return spans.extract_calls(arrivals_df, keep=extra_cols)


def flatten_session_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each shard's session spans and write them as column-pruned call files."""
    input_path = TraceFolder(spark, data_dir).path(SESSIONS)
    return file_stages.flatten_shards(
        spark, input_path, create_scratch_folder(spark, "calls")
    ).rows


@quality_gated(
    """shard string, task_id string, call_id string, attempt_id string, harness string,
    model string, start_time timestamp, end_time timestamp, status_code bigint,
    input_tokens double, output_tokens double, output_message_length bigint,
    is_synthetic_retry boolean, error_type string"""
)
def inject_retry_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calls with their synthetic retries, delaying the calls that were retried."""
    data = TraceFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "augmented")
    return file_stages.inject_shards(
        spark, data.path(CALLS_TABLE), output_dir, data.rates
    ).rows


@quality_gated(
    """shard string, attempt_id string, task_id string, model string, is_synthetic_retry boolean,
    input_tokens double, output_tokens double, execution_cost_usd double"""
)
def price_attempt_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attempt's cost and write the priced shards."""
    data = TraceFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "final")
    return file_stages.price_shards(
        spark, data.path(ATTEMPTS_TABLE), output_dir, data.card
    ).rows


@quality_gated(
    """shard string, sessions bigint, real_calls bigint, synthetic_retries bigint,
    total_cost_usd double, retry_cost_usd double"""
)
def run_file_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages on the raw sessions and summarise each shard."""
    data = TraceFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "stages")
    run = file_stages.run_file_stages(
        spark, data.path(SESSIONS), output_dir, data.rates, data.card
    )
    return shard_summary(data.sessions(), run.stages["price"].rows)
