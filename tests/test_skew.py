"""Test that hot keys are split across tasks and bulk duplicates do not skew shuffles."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tests.made_up import (
    HARNESS_RATES,
    MODEL_RATES,
    RATE_CARD,
    make_attempts_df,
    make_call,
)
from tracecost.functions.times import format_iso_timestamp
from tracecost.operators.pricing import price
from tracecost.operators.slices import MIN_SLICE_ROWS_SETTING
from tracecost.plans.file_stages import inject_shards
from tracecost.reports import timelines
from tracecost.sources.settings_files import failure_rates, rate_card

NUM_ROWS = 150_000


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session that simulates large inputs with small slices and no partition coalescing."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "500")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.minPartitionNum", "16")
    return session


@pytest.fixture(scope="module")
def skewed(cluster_like, tmp_path_factory) -> str:
    """Write a skewed calls dataset and return its path.

    A third of the rows share one task, run and shard, and another third are duplicates of one call.
    """
    path = str(tmp_path_factory.mktemp("skewed") / "calls")
    skewed_key = expr("IF(n % 3 = 1, 'hot', STRING(n DIV 30))")
    (
        make_attempts_df(cluster_like, [make_call("c")])
        .selectExpr("*", f"explode(sequence(1, {NUM_ROWS})) AS id")
        .repartition(16, "id")
        .withColumn("n", expr("IF(id % 3 = 0, 0, id)"))
        .withColumns(
            {
                "call_id": expr("STRING(n)"),
                "attempt_id": expr("STRING(n)"),
                "start_time": format_iso_timestamp(
                    "timestamp_seconds(1770000000 + n DIV 1000)"
                ),
                "task_id": skewed_key,
                "run_id": skewed_key,
                "shard": expr("STRING(n % 3)"),
            }
        )
        .drop("id", "n")
        .write.parquet(path)
    )
    return path


def max_partition_share(df, partition_expr: str) -> float:
    grouped = df.selectExpr(
        f"{partition_expr} AS part", "xxhash64(*) AS content"
    ).groupBy("part")
    counts = [
        row.rows
        for row in grouped.agg(count("*").alias("rows"), F.max("content")).collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize(
    "report", [timelines.attempt_timeline, timelines.run_spend_curve]
)
def test_ordered_reports_distribute_hot_key_across_partitions(
    cluster_like, skewed, capsys, report
):
    result_df = report(
        price(cluster_like.read.parquet(skewed), rate_card(cluster_like, RATE_CARD))
    )
    assert max_partition_share(result_df, "spark_partition_id()") < 0.15
    result_df.explain()
    assert "REPARTITION" not in capsys.readouterr().out


def test_inject_shards_distributes_hot_shard_and_duplicates_across_files(
    cluster_like, skewed, tmp_path
):
    rates = failure_rates(cluster_like, HARNESS_RATES, MODEL_RATES)
    output_df = inject_shards(cluster_like, skewed, str(tmp_path), rates).rows
    assert max_partition_share(output_df, "_metadata.file_name") < 0.15
