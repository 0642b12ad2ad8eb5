"""Deduplicate rows.

These operators are aggregations, so each task removes its own duplicates before the shuffle. Even
a key with billions of duplicates shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tracecost.operators.slices import sort_position

DELIVERY_ORDER = ("arrived_at", "arrival_id")
# SQL expression for a single sort key that orders deliveries by DELIVERY_ORDER.
DELIVERY = sort_position(DELIVERY_ORDER)


def deduplicate(rows: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns and drop exact duplicates. The columns must include the row ID."""
    return rows.selectExpr(*columns).distinct()


def _select_row_per_key(
    agg_func: str, rows: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    selected_row = expr(f"{agg_func}(struct(*), {sort_position(order)}) AS chosen")
    return rows.groupBy(key).agg(selected_row).select("chosen.*")


def first_per_key(
    rows: DataFrame, key: str, order: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """Return the first row for each key according to ``order``, with all columns."""
    return _select_row_per_key("min_by", rows, key, order)


def last_per_key(
    rows: DataFrame, key: str, order: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """Return the last row for each key according to ``order``, with all columns."""
    return _select_row_per_key("max_by", rows, key, order)
