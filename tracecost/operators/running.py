"""Skew-tolerant running aggregates per key, such as row numbers, cumulative sums and lags.

A standard window sends all rows of a key to one task. Here, hot keys are split into slices, the
window is evaluated within each slice, and the result is combined with an offset (the carry)
computed from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tracecost.functions.money import COST, HIGH_UNIT, picodollar_parts
from tracecost.operators.slices import SLICE, Slices, join_null_safe, sort_position
from tracecost.operators.spans import with_timestamps
from tracecost.sources.storage import materialize

_FRAME_TO_CURRENT_ROW = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
_FRAME_BEFORE_CURRENT_ROW = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_FRAME_INCLUDING_TIES = (
    "OVER ({window} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)


@dataclass(frozen=True)
class RunningAggregate:
    """SQL templates that define a running aggregate.

    ``within`` evaluates it over a ``{window}`` of rows. ``summary`` aggregates a whole slice.
    ``carry`` accumulates the ``{summary}`` of preceding slices, and ``no_carry`` replaces it when
    no key is sliced. ``combine`` merges ``{within}`` and ``{carry}``.
    """

    within: str
    summary: str
    carry: str
    combine: str
    no_carry: str = "NULL"


def running_sum(value: str, *, with_ties: bool = False) -> RunningAggregate:
    """Return the cumulative sum of a non-null value, optionally including tied rows."""
    return RunningAggregate(
        within=f"sum({value}) {_FRAME_INCLUDING_TIES if with_ties else _FRAME_TO_CURRENT_ROW}",
        summary=f"sum({value})",
        carry=f"sum({{summary}}) {_FRAME_BEFORE_CURRENT_ROW}",
        combine="{within} + coalesce({carry}, 0)",
    )


def running_row_number() -> RunningAggregate:
    """Return the 1-based row number."""
    return running_sum("1")


def running_usd(cost: str = COST) -> RunningAggregate:
    """Return the cumulative cost through the current row, summed exactly and output as a double."""

    def sum_parts_sql(high: str, low: str, over: str = "") -> str:
        return f"struct(sum({high}) {over} AS high, sum({low}) {over} AS low)"

    def add_carry_sql(part: str) -> str:
        return f"({{within}}.{part} + coalesce({{carry}}.{part}, 0))"

    return RunningAggregate(
        within=sum_parts_sql(*picodollar_parts(cost), _FRAME_TO_CURRENT_ROW),
        summary=sum_parts_sql(*picodollar_parts(cost)),
        carry=sum_parts_sql(
            "{summary}.high", "{summary}.low", _FRAME_BEFORE_CURRENT_ROW
        ),
        combine=f"({add_carry_sql('high')} * {HIGH_UNIT}D + {add_carry_sql('low')}) / 1e12",
        no_carry="struct(0 AS high, 0 AS low)",
    )


def preceding_max(value: str) -> RunningAggregate:
    """Return the maximum over all preceding rows, or null if they have no non-null value."""
    return RunningAggregate(
        within=f"max({value}) {_FRAME_BEFORE_CURRENT_ROW}",
        summary=f"max({value})",
        carry=f"max({{summary}}) {_FRAME_BEFORE_CURRENT_ROW}",
        combine="greatest({within}, {carry})",
    )


def previous_value(value: str) -> RunningAggregate:
    """Return the previous row's value, or null for the first row."""
    # Wrap in a struct to distinguish a null previous value from no previous row in the slice.
    value_struct = f"struct({value} AS value)"
    return RunningAggregate(
        within=f"lag({value_struct}) OVER ({{window}})",
        summary=f"max_by({value_struct}, {{position}})",
        carry="lag({summary}) OVER ({window})",
        combine="coalesce({within}, {carry}).value",
    )


def with_running_aggregates(
    df: DataFrame,
    slices: Slices,
    aggregates: Mapping[str, RunningAggregate],
    *,
    drop_copies: bool = False,
) -> DataFrame:
    """Add running ``aggregates``, using the partition keys and ascending order of ``slices``.

    ``drop_copies`` removes exact duplicates first. Deduplication shares the window's shuffle,
    unless a row has so many duplicates that they must be reduced before that shuffle.
    """
    input_columns = df.columns
    partition_keys = list(slices.keys)
    if slices.are_needed:
        # Materialize the narrow, already parsed rows, since the offsets and window both read them.
        df = materialize(slices.assign(df), "sliced")
        partition_keys = [*partition_keys, SLICE]
    if drop_copies:
        df = (df if slices.has_hot_ties else df.repartition(*partition_keys)).distinct()
    if slices.are_needed:
        # Safe to broadcast: one row per slice of a hot key, so it is bounded like the cut points.
        offsets = broadcast(
            _compute_slice_offsets(slices.of_hot_keys(df), slices, aggregates)
        )
        df = join_null_safe(df, offsets, partition_keys, "left")

    window = (
        f"PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(slices.order)}"
    )
    aggregate_exprs = []
    for name, aggregate in aggregates.items():
        within = aggregate.within.format(window=window)
        carry = f"{name}_carried" if slices.are_needed else aggregate.no_carry
        aggregate_exprs.append(
            f"{aggregate.combine.format(within=within, carry=carry)} AS {name}"
        )
    return df.selectExpr(*input_columns, *aggregate_exprs)


def _compute_slice_offsets(
    df: DataFrame, slices: Slices, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute each slice's offset for every aggregate from the preceding slices of its key."""
    sort_key = sort_position(slices.order)
    window = f"PARTITION BY {', '.join(slices.keys)} ORDER BY {SLICE}"
    summary_exprs, carry_exprs = [], []
    for name, aggregate in aggregates.items():
        summary_exprs.append(
            expr(f"{aggregate.summary.format(position=sort_key)} AS {name}")
        )
        carry_exprs.append(
            f"{aggregate.carry.format(summary=name, window=window)} AS {name}_carried"
        )
    slice_summaries = df.groupBy(*slices.keys, SLICE).agg(*summary_exprs)
    return slice_summaries.selectExpr(*slices.keys, SLICE, *carry_exprs)


def with_running_by_start_time(
    calls: DataFrame,
    keys: Sequence[str],
    row_id: str,
    columns: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Return deduplicated calls or attempts with the given columns and running aggregates per key.

    The window is ordered by start time, with unparseable times last, and then by ``row_id``.
    """
    projected = with_timestamps(calls).selectExpr(*keys, row_id, "start_time", *columns)
    slices = Slices.plan(projected, keys, ["start_time IS NULL", "start_time", row_id])
    return with_running_aggregates(projected, slices, aggregates, drop_copies=True)
