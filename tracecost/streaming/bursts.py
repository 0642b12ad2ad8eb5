"""Sessionize each run's calls into bursts of activity, which late calls can extend or merge.

Spark's session windows would need a watermark to emit, and would merge a hot run's calls in one
task. Instead, calls are pre-aggregated into time buckets as wide as the inactivity gap, so all calls
in a bucket belong to the same burst. Only these buckets (at most 48 per run per day) are stored and
merged into bursts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tracecost.functions.money import usd_sum, usd_total
from tracecost.functions.outcomes import CALL_FAILED
from tracecost.functions.times import MICROS_PER_SECOND, micros_between, utc_date
from tracecost.operators.pricing import price
from tracecost.operators.spans import filter_dated_calls
from tracecost.sources import schemas
from tracecost.sources.days import replace_rows_by_key
from tracecost.sources.tables import Table
from tracecost.streaming.landing import MicroBatch, LandingZone

GAP_SECONDS = 30 * 60


def aggregate_activity_buckets(
    calls: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Aggregate dated, priced calls by run and fixed time bucket, using the burst schema."""
    bucket_col = expr(f"floor(unix_seconds(start_time) / {gap_seconds:d}) AS cell")
    buckets_df = calls.groupBy("run_id", bucket_col).agg(
        expr("min(start_time) AS first_start"),
        expr("max(start_time) AS last_start"),
        expr("count(*) AS calls"),
        expr(f"count_if({CALL_FAILED}) AS failed_calls"),
        usd_sum().alias("total_cost_usd"),
    )
    return buckets_df.drop("cell")


def merge_bursts(intervals_df: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Merge each run's buckets and bursts that overlap or are at most ``gap_seconds`` apart."""
    run_window = "PARTITION BY run_id ORDER BY first_start"
    preceding_window = f"{run_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    active_until = f"max(last_start) OVER ({preceding_window})"
    is_new_burst = f"{micros_between(active_until, 'first_start')} > {gap_seconds * MICROS_PER_SECOND}"
    return (
        intervals_df.withColumn("opens", expr(is_new_burst))
        .withColumn("burst_no", expr(f"count_if(opens) OVER ({run_window})"))
        .groupBy("run_id", "burst_no")
        .agg(
            expr("min(first_start) AS first_start"),
            expr("max(last_start) AS last_start"),
            expr("sum(calls) AS calls"),
            expr("sum(failed_calls) AS failed_calls"),
            usd_total("total_cost_usd").alias("total_cost_usd"),
        )
        .drop("burst_no")
    )


def run_bursts_stream(landing: LandingZone, table: Table, card: DataFrame) -> None:
    """Maintain a table of each run's bursts with exact decimal costs, replacing superseded rows."""
    buckets_table = table.beside("cells")

    def update_bursts(batch: MicroBatch) -> None:
        buckets_table.append_batch(aggregate_activity_buckets(batch.rows), batch.id)
        affected_runs = buckets_table.read(batch.id).select("run_id")
        bursts = merge_bursts(
            buckets_table.rows_with(affected_runs, buckets_table.read().schema)
        )
        dated_bursts = bursts.selectExpr(
            "*", f"{utc_date('first_start')} AS burst_date"
        )
        replace_rows_by_key(table, affected_runs, dated_bursts, "burst_date")

    calls = filter_dated_calls(
        price(landing.read(schemas.CALLS_SCHEMA).filter("run_id IS NOT NULL"), card)
    )
    calls = calls.select("run_id", "start_time", "status_code", "execution_cost_usd")
    landing.drain(calls, update_bursts, table)
