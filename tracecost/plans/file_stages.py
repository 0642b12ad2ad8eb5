"""Three Parquet-to-Parquet stages that need no catalog: flatten, inject retries, price.

Each stage processes all shards in one Spark job, validates them all before writing any, writes one
subfolder per shard, and saves its reports. A rerun overwrites the stage's output.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tracecost.functions.money import cast_decimals_to_double
from tracecost.functions.outcomes import REAL, SYNTHETIC
from tracecost.functions.times import format_iso_timestamp
from tracecost.operators.pricing import price, normalize_token_counts
from tracecost.operators.retries import FILE_POLICY, RetryPolicy, inject_retries
from tracecost.operators.slices import SLICE, Slices
from tracecost.operators.spans import LIGHT_FIELDS, extract_calls, with_timestamps
from tracecost.operators.subtotals import outer_join_totals
from tracecost.overlap import run_concurrently
from tracecost.quality.costs import COST_RULES, invalid_costs
from tracecost.quality.coverage import require_coverage, require_valid_calls
from tracecost.quality.retries import TIMING_RULES
from tracecost.quality.rules import count_violations, not_null
from tracecost.reports import calibration, spend
from tracecost.settings import FailureRates
from tracecost.sources.files import list_files, read_stage
from tracecost.sources.stages import StageFolder

log = logging.getLogger(__name__)

# Output subfolder for each stage of `run_file_stages`, in execution order.
STAGE_FOLDERS = {"flatten": "calls", "inject": "augmented", "price": "final"}

_FILE_ORDER = ("shard", "task_id", "start_time IS NULL", "start_time", "attempt_id")


@dataclass(frozen=True)
class StageResult:
    """A stage's written rows and its reports, keyed by title and saved in ``report_folder``."""

    rows: DataFrame
    reports: Mapping[str, DataFrame]
    report_folder: str


@dataclass(frozen=True)
class PipelineResult:
    """Results of the stages that ran, and the count of negative or null final costs, if checked."""

    stages: Mapping[str, StageResult]
    invalid_costs: int | None


def _fingerprint(spark: SparkSession, source: str, *settings: object) -> str:
    """Hash the input files' names, sizes and modification times, along with the settings."""
    tables = [
        list_files(spark, source),
        *(s for s in settings if isinstance(s, DataFrame)),
    ]
    digest_dfs = (
        table.selectExpr(
            str(index), "count(*)", "bit_xor(xxhash64(to_json(struct(*))))"
        )
        for index, table in enumerate(tables)
    )
    digests = sorted(map(tuple, reduce(DataFrame.union, digest_dfs).collect()))
    options = [setting for setting in settings if not isinstance(setting, DataFrame)]
    return hashlib.sha256(repr([digests, options]).encode()).hexdigest()


def _injection_settings(
    rates: FailureRates, policy: RetryPolicy, times_as_text: bool
) -> tuple:
    return (
        rates.harnesses,
        rates.models,
        rates.calibration,
        rates.fixed_mean,
        policy,
        times_as_text,
    )


def _write_shards(
    df: DataFrame,
    target: str,
    fingerprint: str,
    build_reports: Callable[[DataFrame], Mapping[str, DataFrame]],
) -> StageResult:
    spark = df.sparkSession
    output = StageFolder(spark, target)
    output_df, run_folder = output.replace(df)

    def write_report(title: str, report: DataFrame) -> DataFrame:
        path = f"{run_folder}/reports/{title.replace(' ', '_')}"
        report.write.parquet(path)
        return spark.read.schema(report.schema).parquet(path)

    reports = build_reports(output_df)
    saved_reports = run_concurrently(
        spark, *(partial(write_report, *item) for item in reports.items())
    )
    output.finish(fingerprint)
    return StageResult(
        output_df, dict(zip(reports, saved_reports)), f"{run_folder}/reports"
    )


def _sort_for_output(attempts: DataFrame, calls: DataFrame) -> DataFrame:
    """Sort by shard, task and start time, range-partitioning to split large shards or tasks evenly.

    Range boundaries are sampled from the key columns of ``calls``, which avoids generating the
    retries just to sample them.
    """

    def with_sort_keys(df: DataFrame) -> DataFrame:
        # Duplicate rows tie on every column, so the input partition ID is the final tiebreaker.
        return with_timestamps(df).selectExpr(
            "*", "0 AS every_row", "spark_partition_id() AS split"
        )

    slices = Slices.plan(calls, ["every_row"], [*_FILE_ORDER, "split"], with_sort_keys)
    if slices.are_needed:
        partitioned = slices.assign(with_sort_keys(attempts)).repartitionById(
            slices.most_cuts + 1, SLICE
        )
    else:
        partitioned = attempts.repartition("shard")
    return partitioned.select(attempts.columns).sortWithinPartitions(
        *map(expr, _FILE_ORDER)
    )


def flatten_shards(spark: SparkSession, source: str, target: str) -> StageResult:
    """Flatten nested session shards into call files without payloads."""
    fingerprint = _fingerprint(spark, source)
    sessions = read_stage(spark, source, LIGHT_FIELDS)

    def build_reports(calls: DataFrame) -> dict[str, DataFrame]:
        session_rows = sessions.selectExpr("shard", "1 AS sessions")
        counts = outer_join_totals(
            session_rows, calls.selectExpr("shard", "1 AS calls"), "shard"
        )
        return {"sessions and calls by shard": counts}

    return _write_shards(
        extract_calls(sessions, keep=["shard"]), target, fingerprint, build_reports
    )


def inject_shards(
    spark: SparkSession,
    source: str,
    target: str,
    rates: FailureRates,
    *,
    policy: RetryPolicy = FILE_POLICY,
    times_as_text: bool = False,
) -> StageResult:
    """Add synthetic retries to call files, and sort each shard by task and start time."""
    fingerprint = _fingerprint(
        spark, source, *_injection_settings(rates, policy, times_as_text)
    )
    calls = read_stage(spark, source)
    rules = not_null("call_id")
    if SYNTHETIC in calls.columns:
        rules["not_injected_before"] = REAL
    require_valid_calls(calls, rules, source, rates)
    attempts = _sort_for_output(inject_retries(calls, rates, policy), calls)
    if times_as_text:
        time_columns = ("start_time", "end_time", "original_start_time")
        attempts = attempts.withColumns(
            {name: format_iso_timestamp(name) for name in time_columns}
        )

    def build_reports(output_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "retries by shard": calibration.injection_summary(output_df, rates),
            "drift by harness": calibration.drift_by_harness(output_df, rates),
            "drift by model": calibration.drift_by_model(output_df, rates),
            "retry timing": count_violations(output_df, TIMING_RULES),
        }

    return _write_shards(attempts, target, fingerprint, build_reports)


def price_shards(
    spark: SparkSession, source: str, target: str, card: DataFrame
) -> StageResult:
    """Price every real and synthetic attempt and write the final output files."""
    fingerprint = _fingerprint(spark, source, card)
    attempts = read_stage(spark, source)
    require_coverage(attempts, card=card)

    def build_reports(output_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "cost by shard": cast_decimals_to_double(spend.cost_by(output_df, "shard")),
            "cost by model": spend.models_by_cost(output_df),
            "total and synthetic share": spend.cost_summary(output_df),
            "cost validity": count_violations(output_df, COST_RULES),
        }

    return _write_shards(
        price(normalize_token_counts(attempts), card),
        target,
        fingerprint,
        build_reports,
    )


def run_file_stages(
    spark: SparkSession,
    source: str,
    target: str,
    rates: FailureRates,
    card: DataFrame,
    *,
    stages: Sequence[str] = tuple(STAGE_FOLDERS),
    policy: RetryPolicy = FILE_POLICY,
    resume: bool = False,
) -> PipelineResult:
    """Run the selected stages, writing to subfolders of ``target``, and validate the final costs.

    With ``resume``, a stage is skipped if it already completed with the same inputs and settings.
    """
    stage_specs = {
        "flatten": (flatten_shards, ()),
        "inject": (
            partial(inject_shards, rates=rates, policy=policy),
            _injection_settings(rates, policy, times_as_text=False),
        ),
        "price": (partial(price_shards, card=card), (card,)),
    }
    results = {}
    for name, folder in STAGE_FOLDERS.items():
        (run_stage, settings), output_path = stage_specs[name], f"{target}/{folder}"
        if name in stages:
            saved_fingerprint = (
                StageFolder(spark, output_path).built_from() if resume else None
            )
            if not saved_fingerprint or saved_fingerprint != _fingerprint(
                spark, source, *settings
            ):
                results[name] = run_stage(spark, source, output_path)
        source = output_path

    invalid_count = (
        invalid_costs(read_stage(spark, source)).count() if "price" in stages else None
    )
    if invalid_count:
        log.error("%d costs in %s are negative or missing", invalid_count, source)
    return PipelineResult(results, invalid_count)
