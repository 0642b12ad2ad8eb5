"""Mitigate data skew by splitting hot keys, such as a large run, task or provider, across tasks.

Sampling identifies the hot keys and the cut points that split each one, in sort order, into slices
of similar size. Data is then partitioned by key and slice. Cut points affect only load balancing,
never results. If no key is hot, there are no cut points and query plans are unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

SLICE = "slice_no"

# Keys with fewer rows than this setting are not split.
MIN_SLICE_ROWS_SETTING = "spark.tracecost.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
# Slice size increases to keep the slice count within this limit. This bounds the sample, the cut
# points and all other per-slice state, regardless of input size.
MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16


def min_slice_rows(rows: DataFrame) -> int:
    """Return the row threshold for splitting a key, from the DataFrame's Spark session config."""
    return int(
        rows.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def sort_position(order: Sequence[str]) -> str:
    """Return SQL for a composite sort key built from the ascending ``order`` expressions."""
    return f"struct({', '.join(f'{expr} AS by_{i}' for i, expr in enumerate(order))})"


@dataclass(frozen=True)
class Slices:
    """Partition keys, sort order and the cut points that split hot keys into ranges.

    ``cut_points`` has one row per hot key with a sorted array ``cuts``; it is None if no key is
    hot. ``has_hot_ties`` is true when many rows share a sort key, so no cut point can split them.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cut_points: DataFrame | None = None
    most_cuts: int = 0
    has_hot_ties: bool = False

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda sample: sample,
    ) -> Slices:
        """Compute cut points by counting and sampling ``rows``.

        If the rows to slice are expensive to compute, pass their source and the ``transform`` that
        produces them, which is then applied to the sample only.
        """
        spark = rows.sparkSession
        row_count = rows.count()
        rows_per_slice = max(min_slice_rows(rows), row_count / MAX_SLICES)
        if row_count <= 2 * rows_per_slice:
            return cls(keys, order)

        stride = min(_SAMPLES_PER_SLICE, int(rows_per_slice))
        hot_keys = (
            transform(rows.sample(fraction=stride / rows_per_slice, seed=0))
            .groupBy(*keys)
            .agg(F.expr(f"sort_array(collect_list({sort_position(order)})) AS sampled"))
            .filter(f"size(sampled) >= {stride}")
            .selectExpr(
                *keys,
                f"filter(sampled, (cut, n) -> n % {stride} = {stride - 1}) AS cuts",
                f"size(filter(sampled, (cut, n) -> cut = get(sampled, n + {stride}))) > 0 AS tied",
            )
            .limit(MAX_SLICES)
            .toArrow()
        )
        if hot_keys.num_rows == 0:
            return cls(keys, order)
        return cls(
            keys,
            order,
            cut_points=broadcast(spark.createDataFrame(hot_keys.drop_columns("tied"))),
            most_cuts=pc.max(pc.list_value_length(hot_keys["cuts"])).as_py(),
            has_hot_ties=pc.any(hot_keys["tied"]).as_py(),
        )

    @property
    def are_needed(self) -> bool:
        return self.cut_points is not None

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice number: the count of its key's cut points at or before the row."""
        assigned = join_null_safe(rows, self.cut_points, self.keys, "left").selectExpr(
            "*",
            f"IF(cuts IS NULL, NULL, {sort_position(self.order)}) AS sort_position",
            f"0 AS {SLICE}",
        )
        # Binary search with one projection per bit, so it compiles into the scan's generated code.
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = f"{SLICE} + {1 << bit}"
            slice_expr = (
                f"IF(get(cuts, {candidate} - 1) <= sort_position, {candidate}, {SLICE})"
            )
            assigned = assigned.withColumn(SLICE, F.expr(slice_expr))
        return assigned.drop("cuts", "sort_position")

    def of_hot_keys(self, rows: DataFrame) -> DataFrame:
        """Return only the rows with a hot key. Spark pushes this filter down to the scan."""
        return join_null_safe(
            rows, self.cut_points.select(*self.keys), self.keys, "semi"
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per slice of its key."""
        cut_counts = self.cut_points.selectExpr(*self.keys, "size(cuts) AS last_slice")
        slice_numbers = F.expr("explode(sequence(0, coalesce(last_slice, 0)))")
        joined = join_null_safe(rows, cut_counts, self.keys, "left")
        return joined.withColumn(SLICE, slice_numbers).drop("last_slice")
