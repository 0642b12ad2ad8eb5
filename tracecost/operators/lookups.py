"""Join helpers that broadcast one side after a size check and fall back to a shuffle join."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tracecost.operators.slices import SLICE, Slices
from tracecost.sources.storage import HadoopPath

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
_MAX_BROADCAST_FILES = 256
# Maximum number of keys to broadcast. Set it to 0 to always shuffle.
MAX_BROADCAST_KEYS_SETTING = "spark.tracecost.maxBroadcastKeys"
DEFAULT_MAX_BROADCAST_KEYS = 1_000_000


def is_small(table: DataFrame) -> bool:
    """Return whether the files behind a table, or a query on it, are small enough to broadcast."""
    files = table.inputFiles()
    if not 0 < len(files) <= _MAX_BROADCAST_FILES:
        return False
    total_bytes = sum(
        HadoopPath(table.sparkSession, unquote(uri)).size_in_bytes() for uri in files
    )
    return total_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small file-backed table. Otherwise rely on Spark's size estimate."""
    return broadcast(table) if is_small(table) else table


def _is_broadcastable(keys_df: DataFrame) -> bool:
    max_keys = keys_df.sparkSession.conf.get(
        MAX_BROADCAST_KEYS_SETTING, str(DEFAULT_MAX_BROADCAST_KEYS)
    )
    return keys_df.count() <= int(max_keys)


def prepare_filter_keys(keys_df: DataFrame) -> DataFrame:
    """Prepare the right side of a semi or anti join: broadcast it if small, else deduplicate it.

    An incoming batch is usually much smaller than the table it is merged into, so broadcasting its
    keys lets that table be scanned without a shuffle.
    """
    return broadcast(keys_df) if _is_broadcastable(keys_df) else keys_df.distinct()


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, slices: Slices, how: str
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` (one row per key), spreading each hot key across tasks."""
    if not slices.are_needed:
        return rows.join(lookup_df, list(slices.keys), how)
    joined_df = slices.assign(rows).join(
        slices.replicate(lookup_df), [*slices.keys, SLICE], how
    )
    return joined_df.drop(SLICE)


def semi_join_on_key(
    rows: DataFrame, other_df: DataFrame, key: str, *, spread_by: str
) -> DataFrame:
    """Return the rows whose key is in ``other_df``, splitting hot keys on column ``spread_by``."""
    keys_df = other_df.select(key).distinct()
    if _is_broadcastable(keys_df):
        return rows.join(broadcast(keys_df), key, "semi")
    return skew_join(rows, keys_df, Slices.plan(rows, [key], [spread_by]), "semi")
