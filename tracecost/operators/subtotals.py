"""Join, roll up and merge pre-aggregated measures."""

from __future__ import annotations

from collections.abc import Sequence

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def _sum_by(df: DataFrame, *keys: str) -> DataFrame:
    measures = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(expr(f"coalesce(sum({c}), 0) AS {c}") for c in measures)
    )


def outer_join_totals(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Sum both tables' measures for every key in either, including null. Missing totals are 0."""
    return _sum_by(left.unionByName(right, allowMissingColumns=True), key)


def with_subtotals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the non-key columns of a pre-aggregated DataFrame over each prefix of ``keys``.

    ``depth`` is the number of grouping keys in a row, which distinguishes rolled-up keys from null
    key values. Unlike ROLLUP, this returns a grand total even for empty input.
    """
    measures = [name for name in df.columns if name not in keys]
    levels = df.selectExpr(
        f"explode(sequence(0, {len(keys)})) AS depth", "*"
    ).selectExpr(
        "depth",
        *(f"IF(depth > {i}, {key}, NULL) AS {key}" for i, key in enumerate(keys)),
        *measures,
    )
    grand_total = df.sparkSession.sql("SELECT 0 AS depth")
    return _sum_by(
        levels.unionByName(grand_total, allowMissingColumns=True), "depth", *keys
    )


def merge_subtotals(subtotals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column, preserving its data type."""
    measures = [field for field in subtotals.schema if field.name not in keys]
    sums = (
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in measures
    )
    return subtotals.groupBy(*keys).agg(*sums)
