"""Skew-aware many-to-one joins, where a single key may account for a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from tracecost.llm.blocks import document_key
from tracecost.operators.lookups import is_small
from tracecost.operators.slices import min_slice_rows
from tracecost.sources.storage import materialize, generate_unique_name

# Salt only the hottest keys to bound the broadcast size. Any remaining key accounts for less than
# 1 / _MAX_SALTED_KEYS of the rows.
_MAX_SALTED_KEYS = 100_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to the materialized table ``lookup_df``, which has few rows per key.

    The lookup table is broadcast if its files are small. Otherwise both sides are shuffled and hot
    keys are salted in proportion to their row count, with their lookup rows replicated per salt.
    ``counts`` optionally provides precomputed (key, row count) pairs.
    """
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    salt_col = f"salt_{generate_unique_name()}"
    n_salts_col = f"salts_{generate_unique_name()}"
    counts = df.groupBy(key).count() if counts is None else counts.toDF(key, "count")
    hot_keys = (
        counts.select(key, ceil(col("count") / min_slice_rows(df)).alias(n_salts_col))
        .filter(col(n_salts_col) > 1)
        .orderBy(desc(n_salts_col))
        .limit(_MAX_SALTED_KEYS)
    )
    hot_keys = broadcast(materialize(hot_keys, "hot-keys"))
    if hot_keys.isEmpty():
        return df.join(lookup_df, key, how)
    n_salts = coalesce(n_salts_col, lit(1))
    # Salt by partition ID: it can separate identical rows and is stable across task retries.
    df = df.join(hot_keys, key, "left").withColumn(
        salt_col, spark_partition_id() % n_salts
    )
    lookup_df = lookup_df.join(hot_keys, key, "left").withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return (
        df.drop(n_salts_col)
        .join(lookup_df.drop(n_salts_col), [key, salt_col], how)
        .drop(salt_col)
    )


def exclude_documents(docs: DataFrame, keys: DataFrame, text_col: str) -> DataFrame:
    """Drop rows whose `document_key` is in ``keys``, a materialized column of distinct keys."""
    key_col = f"key_{generate_unique_name()}"
    keyed_df = docs.withColumn(key_col, document_key(text_col))
    return lookup_join(keyed_df, keys.toDF(key_col), key_col, "anti").drop(key_col)


def select_one_row_per_key(
    docs: DataFrame, keys: DataFrame, text_col: str
) -> DataFrame:
    """Keep one row per `document_key` in ``keys``, a materialized column of distinct keys."""
    key_col = f"key_{generate_unique_name()}"
    keyed_df = docs.withColumn(key_col, document_key(text_col))
    return (
        lookup_join(keyed_df, keys.toDF(key_col), key_col, "semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )
