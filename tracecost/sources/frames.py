"""Helpers for creating small DataFrames without starting Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_struct = lit(None).cast(_to_struct_type(schema)).alias("row")
    return spark.range(0).select(null_struct).select("row.*").limit(0)


def create_broadcastable_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with known size statistics, so Spark can broadcast it automatically."""
    schema = _to_struct_type(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return (
        spark.createDataFrame(arrow_table, schema)
        if arrow_table.num_rows
        else create_empty_df(spark, schema)
    )
