"""Readers for shards of nested sessions and flattened calls.

Readers that accept ``call_fields`` prune spans to the fields needed for those flat call columns.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tracecost.sources import schemas
from tracecost.sources.stages import SHARD_PARTITION_COL, StageFolder
from tracecost.sources.tables import Table
from tracecost.sources.versions import CURRENT_SESSIONS_SQL

CATALOG_PREFIX = "table:"

CallFields = Iterable[str] | None


def _prune_schema(schema: StructType, call_fields: CallFields) -> StructType:
    if call_fields is None or "spans" not in schema.names:
        return schema
    return schemas.prune_span_schema(schema, call_fields)


def read_sessions(
    spark: SparkSession,
    path: str,
    call_fields: CallFields = None,
    schema: StructType = schemas.SESSIONS_SCHEMA,
) -> DataFrame:
    """Read session files with an explicit schema, regardless of which span fields each file has."""
    return spark.read.schema(_prune_schema(schema, call_fields)).parquet(path)


def read_raw(
    spark: SparkSession, *paths: str, call_fields: CallFields = None
) -> DataFrame:
    """Read Parquet files or directories with schema merging. Missing fields are read as null."""
    df = spark.read.option("mergeSchema", True).parquet(*paths)
    pruned_schema = _prune_schema(df.schema, call_fields)
    return (
        df
        if pruned_schema == df.schema
        else spark.read.schema(pruned_schema).parquet(*paths)
    )


def read_shards(
    spark: SparkSession, *paths: str, call_fields: CallFields = None
) -> DataFrame:
    """Read like `read_raw`, deriving ``shard`` from the file name if the column is missing."""
    df = read_raw(spark, *paths, call_fields=call_fields)
    if "shard" in df.columns:
        return df
    return df.withColumn(
        "shard", expr(r"regexp_replace(_metadata.file_name, r'\.[^.]*$', '')")
    )


def read_table(table: Table, call_fields: CallFields = None) -> DataFrame:
    """Read a catalog table or view. Span pruning applies only to unpartitioned Parquet tables."""
    df, spark = table.read(), table.spark
    pruned_schema = _prune_schema(df.schema, call_fields)
    if pruned_schema == df.schema:
        return df
    if table.base is not table:
        return spark.sql(CURRENT_SESSIONS_SQL, rows=read_table(table.base, call_fields))
    return (
        spark.read.schema(pruned_schema).parquet(location)
        if (location := table.folder)
        else df
    )


def read_stage(
    spark: SparkSession, source: str, call_fields: CallFields = None
) -> DataFrame:
    """Read a stage output directory, other Parquet shards, or a catalog table (``table:<name>``)."""
    if source.startswith(CATALOG_PREFIX):
        return read_table(
            Table(spark, source.removeprefix(CATALOG_PREFIX)), call_fields
        )
    StageFolder(spark, source).require_complete()
    return read_shards(spark, source, call_fields=call_fields).drop(SHARD_PARTITION_COL)


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """List the path, size and modification time of a `read_stage` source's files without opening them."""
    paths = (
        read_stage(spark, source).inputFiles()
        if source.startswith(CATALOG_PREFIX)
        else None
    )
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(source if paths is None else list(map(unquote, paths))).drop(
        "content"
    )
