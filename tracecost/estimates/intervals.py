"""Bootstrap confidence intervals, to separate real cost-per-success differences from noise.

Uses the Poisson bootstrap: when n tasks are resampled with replacement, each task's count is
approximately Poisson(1). Each task therefore derives its weight for every resample from a hash of
its ID, independently of partitioning, and only partial sums are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    lit,
    posexplode,
    when,
    xxhash64,
)

from tracecost.functions.money import USD, ratio, usd_sum, usd_total
from tracecost.functions.outcomes import SUCCESSFUL
from tracecost.operators.slices import join_null_safe
from tracecost.sources.storage import materialize

MIN_TASKS = 30

_PAIR_KEYS = ["model", "harness"]
_SUMS_SCHEMA = (
    "model string, harness string, costs array<double>, successes array<double>"
)
_TASK_BATCH_SIZE = 256


def cost_per_success_intervals(
    attempts: DataFrame, resamples: int = 2_000, seed: int = 42
) -> DataFrame:
    """Compute a 95% CI for cost per success by model and harness, resampling at the task level."""
    tasks = attempts.groupBy(*_PAIR_KEYS, "task_id").agg(
        usd_sum().alias("cost"), expr(f"count_if({SUCCESSFUL}) AS successes")
    )
    tasks = tasks.withColumn("task_id", xxhash64("task_id", lit(seed)))
    tasks = materialize(
        tasks.sortWithinPartitions(*_PAIR_KEYS, "task_id"), "task-costs"
    )

    ratios = (
        tasks.withColumn("cost", expr("DOUBLE(cost)"))
        .mapInArrow(_make_resampler(resamples), _SUMS_SCHEMA)
        .select(*_PAIR_KEYS, posexplode(arrays_zip("costs", "successes")))
        .groupBy(*_PAIR_KEYS, "pos")
        .agg(
            ratio(f"sum(CAST(col.costs AS {USD}))", "sum(col.successes)").alias("ratio")
        )
    )
    quantile = "percentile_disc({}) WITHIN GROUP (ORDER BY ratio) AS {}".format
    bounds = ratios.groupBy(*_PAIR_KEYS).agg(
        expr(quantile(0.025, "low")), expr(quantile(0.975, "high"))
    )
    totals = tasks.groupBy(*_PAIR_KEYS).agg(
        count("*").alias("tasks"),
        usd_total("cost").alias("cost"),
        F.sum("successes").alias("won"),
    )
    when_enough_tasks = partial(when, expr(f"tasks >= {MIN_TASKS}"))
    return join_null_safe(totals, bounds, _PAIR_KEYS, "inner").select(
        *_PAIR_KEYS,
        "tasks",
        ratio("cost", "won").alias("cost_per_success"),
        when_enough_tasks(col("low")).alias("ci_low"),
        when_enough_tasks(col("high")).alias("ci_high"),
    )


def _make_resampler(resamples: int):
    """Build a ``mapInArrow`` function summing weighted cost and successes per pair and resample."""
    poisson_cdf = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(16)])
    thresholds = (poisson_cdf * 2.0**64).astype(np.uint64)
    # Increment and mixing constants of the SplitMix64 generator.
    offsets = np.arange(resamples, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mix_rounds = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))

    def poisson_weights(task_hashes: np.ndarray) -> np.ndarray:
        draws = task_hashes.view(np.uint64)[:, None] + offsets
        for shift, multiplier in mix_rounds:
            draws = (draws ^ draws >> np.uint64(shift)) * np.uint64(multiplier)
        return np.searchsorted(thresholds, draws)

    def resample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            list_aggs = [(name, "list") for name in ("task_id", "cost", "successes")]
            pairs = (
                pa.table(batch)
                .group_by(_PAIR_KEYS, use_threads=False)
                .aggregate(list_aggs)
            )
            for i in range(pairs.num_rows):
                hashes, *metrics = (
                    pairs[f"{name}_list"][i].values for name, _ in list_aggs
                )
                hashes, metrics = hashes.to_numpy(), np.array(
                    [m.to_numpy() for m in metrics]
                )
                sums = np.zeros((2, resamples))
                for start in range(0, len(hashes), _TASK_BATCH_SIZE):
                    chunk = slice(start, start + _TASK_BATCH_SIZE)
                    sums += metrics[:, chunk] @ poisson_weights(hashes[chunk])
                keys = {
                    name: pairs[name].take([i]).combine_chunks() for name in _PAIR_KEYS
                }
                yield pa.record_batch(
                    {**keys, "costs": [sums[0]], "successes": [sums[1]]}
                )

    return resample
