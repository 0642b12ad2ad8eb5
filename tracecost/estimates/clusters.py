"""K-means clustering of tasks by call count, prompt size, output size, failures and tool use."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tracecost.functions.money import or_zero
from tracecost.functions.outcomes import CALL_FAILED
from tracecost.operators.repeats import deduplicate
from tracecost.overlap import run_concurrently
from tracecost.sources.storage import materialize

_POINTS_PER_PARTITION = 200_000
# Call and token counts span orders of magnitude, so they are log-transformed.
_FEATURE_EXPRS = (
    "log1p(calls)",
    "log1p(mean_input_tokens)",
    "log1p(mean_output_tokens)",
    "failed_share",
    "tool_share",
)


def task_usage(calls: DataFrame) -> DataFrame:
    """Compute the five usage metrics per task. Missing and negative token counts become 0."""
    unique_calls = deduplicate(
        calls,
        "task_id",
        "call_id",
        f"greatest({or_zero('input_tokens')}, 0) AS input_tokens",
        f"greatest({or_zero('output_tokens')}, 0) AS output_tokens",
        f"{CALL_FAILED} AS failed",
        "has_tool_definitions",
    )
    return unique_calls.groupBy("task_id").agg(
        F.expr("count(*) AS calls"),
        F.expr("avg(input_tokens) AS mean_input_tokens"),
        F.expr("avg(output_tokens) AS mean_output_tokens"),
        F.expr("avg(INT(failed)) AS failed_share"),
        F.expr("avg(INT(has_tool_definitions)) AS tool_share"),
    )


def task_usage_clusters(
    calls: DataFrame, num_clusters: int = 5, restarts: int = 3
) -> DataFrame:
    """Return `task_usage` with a k-means ``cluster`` ID, numbered from fewest calls to most."""
    tasks = materialize(task_usage(calls), "task-usage")
    stat_exprs = [
        f"struct(round(avg({expr}), 9), round(stddev_pop({expr}), 9))"
        for expr in _FEATURE_EXPRS
    ]
    task_count, *feature_stats = tasks.selectExpr("count(*)", *stat_exprs).first()
    scaled_exprs = [
        f"(({expr} - {mean!r}D) / {stddev!r}D)"
        for expr, (mean, stddev) in zip(_FEATURE_EXPRS, feature_stats)
        if stddev
    ]
    if not scaled_exprs:
        return tasks.withColumn("cluster", lit(0))

    points = _weighted_points(tasks, scaled_exprs, task_count)
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=300, tol=1e-6, weightCol="tasks")
        for seed in range(restarts)
    ]
    models = run_concurrently(
        calls.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / task_count, 9)
    )

    distances_sql = ", ".join(
        " + ".join(
            f"pow({expr} - {value!r}D, 2)"
            for expr, value in zip(scaled_exprs, centroid)
        )
        for centroid in sorted(
            centroid.round(9).tolist() for centroid in best_model.clusterCenters()
        )
    )
    return tasks.selectExpr("*", f"array({distances_sql}) AS distances").selectExpr(
        *tasks.columns,
        "INT(array_position(distances, array_min(distances)) - 1) AS cluster",
    )


def _weighted_points(
    tasks: DataFrame, feature_exprs: list[str], task_count: int
) -> DataFrame:
    """Return the distinct feature vectors, each weighted by its task count."""
    # K-means initialization samples rows by position, so partition and sort deterministically.
    return (
        tasks.groupBy(F.expr(f"array({', '.join(feature_exprs)}) AS point"))
        .agg(F.expr("count(*) AS tasks"))
        .repartition(task_count // _POINTS_PER_PARTITION + 1, "point")
        .sortWithinPartitions("point")
        .select(array_to_vector(col("point")).alias("features"), "tasks")
    )
