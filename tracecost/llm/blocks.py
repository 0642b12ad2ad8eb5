"""Helpers for applying vectorised Python functions to text in size-limited Arrow blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracecost.llm.arrays import chunk_slices

BLOCK_BYTES = 1 << 20
# Added to each row's size so that a block of empty texts cannot grow without limit.
_ROW_OVERHEAD_BYTES = 64
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 1_900_000


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key(text_col: str = "text") -> Column:
    """Build the document join key. The text hash disambiguates duplicate and null ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitize_text(text_col)).alias("text_hash"),
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order into blocks of up to ``block_bytes`` of ``text``, or one larger row."""
    pending = None
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype("int64")
            + _ROW_OVERHEAD_BYTES
        )
        for row_slice in chunk_slices(sizes, block_bytes):
            block = batch[row_slice]
            size = sizes[row_slice].sum()
            if pending and pending[1] + size <= block_bytes:
                block = pa.concat_batches([pending[0], block])
                size = pending[1] + size
            elif pending:
                yield pending[0]
            pending = block, size
    if pending:
        yield pending[0]


def add_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand a struct into top-level columns, replacing any existing columns in ``field_names``.

    Expanding with a generator prevents the optimizer from duplicating an expensive expression in
    every filter and projection that references one of its fields.
    """
    other_cols = [name for name in df.columns if name.lower() not in field_names]
    quoted_cols = ["`" + name.replace("`", "``") + "`" for name in other_cols]
    return df.select(*quoted_cols, inline(array(struct_col)))


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Lower the maximum Arrow batch size unless the session already configures it.

    Each batch has several off-heap copies, so Spark's 64 MB default would use more memory than any
    of the operators.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_SETTING, None) is None:
        conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def annotate(
    docs: DataFrame,
    text_col: str,
    schema_ddl: str,
    kernel: Callable[[pa.Array], Sequence],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the ``schema_ddl`` columns by calling ``kernel`` on blocks of the text column only."""
    _limit_arrow_batch_size(docs)
    spark_schema = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def annotate_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch([texts], ["text"]) for texts in arrays)
        for block in rebatch_by_size(batches, block_bytes):
            yield record_batch(kernel(block["text"]), schema).to_struct_array()
        # Python workers are reused and would otherwise retain their peak memory in later stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return add_fields(docs, annotate_udf(sanitize_text(text_col)), spark_schema.names)


def map_blocks(
    df: DataFrame,
    schema_ddl: str,
    kernel: Callable[[pa.RecordBatch], Sequence],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each block of rows to any number of output rows. Requires a non-null ``text`` column."""
    _limit_arrow_batch_size(df)
    schema = arrow_schema(schema_ddl)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, block_bytes):
            yield record_batch(kernel(block), schema)

    return df.mapInArrow(apply_kernel, schema_ddl)
