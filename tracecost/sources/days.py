"""Incremental updates for date-partitioned tables that rewrite only the affected partitions.

Partitions are swapped one at a time. Both operations are safe to retry after a partial update.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tracecost.operators.lookups import prepare_filter_keys
from tracecost.operators.subtotals import merge_subtotals
from tracecost.sources.storage import materialize
from tracecost.sources.tables import BATCH_ID_COL, Table


def merge_daily_subtotals(
    table: Table,
    delta_df: DataFrame,
    date_col: str,
    key_cols: Sequence[str],
    batch_id: str,
    add_derived_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Merge a batch's subtotals into the stored totals, then apply ``add_derived_columns``.

    Each partition records the last batch merged into it, so a retried batch is not counted twice.
    """
    delta_df = materialize(merge_subtotals(delta_df, [*key_cols, date_col]), "gains")
    dates = _days(delta_df, date_col)
    existing_df = table.read_or_empty(
        delta_df.withColumn(BATCH_ID_COL, lit(batch_id)).schema
    )
    if table.exists():
        dates -= _days(
            existing_df.filter(
                col(date_col).isin(dates) & (col(BATCH_ID_COL) == batch_id)
            ),
            date_col,
        )
    totals_df = merge_subtotals(
        existing_df.drop(BATCH_ID_COL)
        .union(delta_df)
        .filter(col(date_col).isin(dates)),
        [*key_cols, date_col],
    )
    table.replace_days(
        add_derived_columns(totals_df).withColumn(BATCH_ID_COL, lit(batch_id)),
        date_col,
        dates,
    )


def replace_rows_by_key(
    table: Table, keys_df: DataFrame, updates_df: DataFrame, date_col: str
) -> None:
    """Replace all rows matching the given non-null keys with ``updates_df``, across all partitions."""
    updates_df = materialize(updates_df, "changes")
    if not table.exists():
        return table.replace_days(updates_df, date_col, _days(updates_df, date_col))
    existing_df = table.read_or_empty(updates_df.schema)
    filter_keys_df = prepare_filter_keys(keys_df)
    matched_df = existing_df.join(filter_keys_df, keys_df.columns, "semi").select(
        updates_df.columns
    )
    changed_dates = _days(
        matched_df.exceptAll(updates_df).union(updates_df.exceptAll(matched_df)),
        date_col,
    )
    merged_df = (
        existing_df.join(filter_keys_df, keys_df.columns, "anti")
        .select(updates_df.columns)
        .union(updates_df)
    )
    table.replace_days(
        merged_df.filter(col(date_col).isin(changed_dates)), date_col, changed_dates
    )


def _days(df: DataFrame, date_col: str) -> set[date]:
    return {value for (value,) in df.select(date_col).distinct().collect()}
