"""Shuffle many small records by packing them into a few rows of ``shard`` and ``packed`` columns.

Shuffling a small numeric record as its own row takes several times its size and is much slower.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tracecost.llm.arrays import mix64, pack, run_bounds, unpack
from tracecost.llm.blocks import arrow_schema, record_batch

PACKED_SCHEMA = "shard int, packed array<binary>"

Columns = Sequence[np.ndarray]

_RECORDS_PER_CHUNK = 1 << 18


def hash_keys(columns: Columns) -> np.ndarray:
    """Combine integer columns into one 64-bit hash per record. A single column is returned as is."""
    keys = columns[-1]
    for column in columns[-2::-1]:
        keys = mix64(keys).view(np.int64) + column
    return keys


def sum_by_key(columns: Columns, n_keys: int) -> list[np.ndarray]:
    """Group by the first ``n_keys`` columns and sum the remaining columns."""
    group_ids, keys = pd.factorize(hash_keys(columns[:n_keys]))
    row_per_group = np.empty(len(keys), np.intp)
    row_per_group[group_ids] = np.arange(len(group_ids))
    sums = (
        np.bincount(group_ids, values).astype(values.dtype)
        for values in columns[n_keys:]
    )
    return [*(column[row_per_group] for column in columns[:n_keys]), *sums]


def iter_partial_sums(
    chunks: Iterable[Columns], n_keys: int, most_keys: float = _RECORDS_PER_CHUNK
) -> Iterator[Columns]:
    """Apply `sum_by_key` to a stream, flushing partial sums once they exceed ``most_keys`` keys."""
    buffer, n_pending = [], 0

    def merge_buffer() -> None:
        columns = [np.concatenate(column) for column in zip(*buffer)]
        buffer.clear()
        buffer.append(sum_by_key(columns, n_keys))

    for chunk in chunks:
        buffer.append(chunk)
        n_pending += len(chunk[0])
        if n_pending > max(_RECORDS_PER_CHUNK, len(buffer[0][0])):
            merge_buffer()
            n_pending = 0
            if len(buffer[0][0]) > most_keys:
                yield buffer.pop()
    if buffer:
        merge_buffer()
        yield buffer.pop()


def pack_by_shard(shards: np.ndarray, columns: Columns) -> tuple[list, list]:
    """Group records by target shard and pack them into the two columns of `PACKED_SCHEMA`."""
    by_shard = dict(group_indices_by_shard(shards))
    return list(by_shard), [
        [pack(c[indices].view(np.int64)) for c in columns]
        for indices in by_shard.values()
    ]


def group_indices_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard number with its record indices in ascending order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    for start, end in pairwise(run_bounds(shards[order])):
        yield int(shards[order[start]]), order[start:end]


def unpack_batches(
    batches: Iterable[pa.RecordBatch], n_floats: int = 0
) -> Iterator[list[np.ndarray]]:
    """Yield each row's unpacked columns. The last ``n_floats`` are floats, the rest integers."""
    for batch in batches:
        for row in batch["packed"]:
            columns, n_integers = list(map(unpack, row.as_py())), len(row) - n_floats
            yield columns[:n_integers] + [
                column.view(float) for column in columns[n_integers:]
            ]


def map_shards(
    df: DataFrame,
    n_shards: int,
    output_ddl: str,
    func: Callable[[int, Iterator[pa.RecordBatch]], Iterator[Sequence]],
) -> DataFrame:
    """Repartition by ``shard`` and stream each shard's rows through ``func`` in its own task.

    If there is a ``kind`` column, each batch holds a single kind, in ascending order. An optional
    ``copy`` column offsets the partition ID to spread one shard across several tasks.
    """
    schema = arrow_schema(output_ddl)
    sort_cols = [n for n in ("shard", "kind") if n in df.columns]

    def split_batches_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.unique(
                np.hstack([run_bounds(batch[name].to_numpy()) for name in sort_cols])
            )
            yield from (batch[start:end] for start, end in pairwise(bounds))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in groupby(
            split_batches_by_key(batches), lambda batch: batch["shard"][0].as_py()
        ):
            yield from (
                record_batch(result, schema) for result in func(shard, shard_batches)
            )

    partition_id = expr("shard + copy" if "copy" in df.columns else "shard")
    partitioned_df = df.repartitionById(n_shards, partition_id)
    if "kind" in sort_cols:
        partitioned_df = partitioned_df.sortWithinPartitions(sort_cols)
    return partitioned_df.mapInArrow(process_partition, output_ddl)


def sum_packed_by_key(
    packed_df: DataFrame, n_shards: int, output_ddl: str, n_keys: int
) -> DataFrame:
    """Sum packed records that were sharded by key, returning one unpacked row per key."""
    n_floats = sum(
        pa.types.is_floating(field.type) for field in arrow_schema(output_ddl)
    )
    partial_sums = map_shards(
        packed_df,
        n_shards,
        output_ddl,
        lambda _, batches: iter_partial_sums(unpack_batches(batches, n_floats), n_keys),
    )
    key_cols = partial_sums.columns[:n_keys]
    value_cols = partial_sums.columns[n_keys:]
    return partial_sums.groupBy(key_cols).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )


def pack_rows(df: DataFrame, n_shards: int) -> DataFrame:
    """Pack non-null long columns into `PACKED_SCHEMA` rows, sharded by the first column (a hash)."""
    schema = arrow_schema(PACKED_SCHEMA)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [column.to_numpy() for column in batch.columns]
            yield record_batch(pack_by_shard(columns[0] % n_shards, columns), schema)

    return df.mapInArrow(pack_partition, PACKED_SCHEMA)
