"""Merge-on-read upserts that keep one row per session without rewriting stored payloads.

Storage is append-only. An arrival that supersedes a stored row references that row, and the table
is exposed as a view that filters out superseded rows. Deduplication uses only the session ID and
arrival ordering columns, so spans are never sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tracecost.operators.lookups import broadcast_if_small
from tracecost.operators.repeats import (
    DELIVERY,
    DELIVERY_ORDER,
    first_per_key,
    last_per_key,
)
from tracecost.sources.storage import materialize
from tracecost.sources.tables import Table

# ``{rows}`` is the table of all stored versions. Rows from the initial load have a null arrival ID.
SUPERSEDED_ARRIVALS_SQL = (
    "SELECT session_id, displaced_arrival_id FROM {rows} WHERE displaces"
)
CURRENT_SESSIONS_SQL = f"""SELECT stored.* FROM {{rows}} AS stored LEFT ANTI JOIN ({SUPERSEDED_ARRIVALS_SQL}) AS gone
    ON stored.session_id = gone.session_id AND stored.arrival_id <=> gone.displaced_arrival_id"""

_STATE_SCHEMA = (
    "session_id string, arrived_at timestamp, arrival_id bigint, row_state string"
)


def deduplicate_arrival_keys(arrivals_df: DataFrame, *, latest: bool) -> DataFrame:
    """Return the IDs, timestamp and row count (``copies``) of each session's first or latest arrival."""
    arrival_keys_df = arrivals_df.groupBy("session_id", *DELIVERY_ORDER).agg(
        count("*").alias("copies")
    )
    dedup_fn = last_per_key if latest else first_per_key
    return materialize(
        dedup_fn(arrival_keys_df.filter("session_id IS NOT NULL"), "session_id"),
        "deliveries",
    )


def get_full_arrival_rows(arrivals_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row per key from `deduplicate_arrival_keys`, plus any columns added to ``keys_df``."""
    keys_df = materialize(keys_df, "chosen")

    def join_arrivals(condition: str) -> DataFrame:
        filtered_keys_df = (
            broadcast_if_small(keys_df).filter(condition).drop("arrived_at", "copies")
        )
        return arrivals_df.join(filtered_keys_df, ["arrival_id", "session_id"])

    if keys_df.filter("copies > 1").isEmpty():
        return join_arrivals("true")
    return join_arrivals("copies = 1").union(
        join_arrivals("copies > 1").dropDuplicates(["session_id"])
    )


def keep_deliveries(table: Table, arrivals_df: DataFrame, *, latest: bool) -> None:
    """Upsert each session's first or latest arrival if it is new or supersedes the stored row.

    ``row_state`` is ``inserted``, or ``replaced`` if the session was part of the initial load.
    """
    candidate_keys_df = deduplicate_arrival_keys(arrivals_df, latest=latest)
    if table.base is not table:
        table.show_only(CURRENT_SESSIONS_SQL)
    existing_df = table.rows_with(
        candidate_keys_df.select("session_id"), StructType.fromDDL(_STATE_SCHEMA)
    ).selectExpr(
        "session_id",
        f"{DELIVERY} AS stored",
        "arrival_id AS displaced_arrival_id",
        "row_state",
    )
    upsert_keys_df = (
        candidate_keys_df.join(existing_df, "session_id", "left")
        .filter(f"stored IS NULL OR {DELIVERY} {'>' if latest else '<'} stored")
        .selectExpr(
            "* EXCEPT (stored, row_state)",
            "stored IS NOT NULL AS displaces",
            "IF(stored IS NULL, 'inserted', coalesce(row_state, 'replaced')) AS row_state",
        )
    )
    upserts_df = get_full_arrival_rows(arrivals_df, upsert_keys_df)
    if table.base is table:
        # Create the view before appending new versions so readers never see duplicate sessions.
        table.append(upserts_df.limit(0))
        table.show_only(CURRENT_SESSIONS_SQL)
    table.append(upserts_df)
