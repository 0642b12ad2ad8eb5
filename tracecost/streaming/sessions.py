"""Stream landed session files into tables."""

from __future__ import annotations

import dataclasses
import re

from pyspark.sql import DataFrame

from tracecost.errors import Refused
from tracecost.functions.money import COST
from tracecost.operators.retries import TABLE_POLICY, RetryPolicy, priced_attempts
from tracecost.operators.spans import BOTH_MODEL_NAMES, extract_calls
from tracecost.quality.screening import (
    ACCEPTED,
    REJECTED,
    DEFAULT_REJECT_REASONS,
    validate_calls,
)
from tracecost.settings import FailureRates
from tracecost.sources import schemas
from tracecost.sources.files import read_raw
from tracecost.sources.storage import generate_unique_name
from tracecost.sources.tables import Table
from tracecost.sources.versions import keep_deliveries
from tracecost.streaming.landing import MicroBatch, LandingZone, cached

_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


def ingest_stream(
    landing: LandingZone, table: Table, *, full_refresh: bool = False
) -> int:
    """Append each landed file exactly once, unchanged, and return the table's row count.

    The stream yields the paths of unprocessed files, and each batch is read with the schema of its
    own files only. New columns therefore evolve the table schema without reopening older files.

    The table metadata records its checkpoint generation. ``full_refresh`` starts a new generation,
    whose first batch atomically replaces the rows, schema and progress.
    """
    if table.exists() and "generation" not in table.notes and not full_refresh:
        raise Refused(
            f"{table.name} was not streamed; only a full refresh may replace it"
        )
    generation = (
        None if full_refresh else table.notes.get("generation")
    ) or generate_unique_name()

    def ingest_batch(batch: MicroBatch) -> None:
        metadata = table.notes
        is_first_batch = metadata.get("generation") != generation
        if not is_first_batch and batch.id in table.partitions():
            return
        # Collects at most `LandingZone.max_files_per_batch` paths to the driver.
        paths = [
            _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", row.path)
            for row in batch.rows.collect()
        ]
        staged = table.stage(read_raw(landing.spark, *paths))
        batch_row_count = staged.rows.count()
        if is_first_batch:
            table.replace(
                staged,
                batch_id=batch.id,
                generation=generation,
                counted=batch_row_count,
            )
        else:
            table.note(
                counted=_get_row_count(table), adding=[batch.id, batch_row_count]
            )
            table.append_batch(staged, batch.id)

    landing = dataclasses.replace(
        landing, checkpoint=f"{landing.checkpoint}/{generation}"
    )
    landing.drain(landing.paths(), ingest_batch, table)
    if full_refresh and table.notes.get("generation") != generation:
        table.drop()
    return _get_row_count(table)


def _get_row_count(table: Table) -> int:
    """Return the running row count from the table metadata.

    The latest batch's count is recorded before its commit, so it is included only once committed.
    """
    metadata = table.notes
    batch_id, batch_row_count = metadata.get("adding", (None, 0))
    return metadata.get("counted", 0) + (
        batch_row_count if batch_id in table.partitions() else 0
    )


def deduplicate_sessions_stream(landing: LandingZone, table: Table) -> None:
    """Keep each session's first delivery, even when duplicates arrive late or out of order.

    The target table doubles as deduplication state; a batch reads only its id and delivery columns.
    """

    def deduplicate_batch(batch: MicroBatch) -> None:
        keep_deliveries(table, batch.rows, latest=False)

    landing.drain(landing.read(schemas.ARRIVALS_SCHEMA), deduplicate_batch, table)


def attempts_stream(
    landing: LandingZone,
    attempts_table: Table,
    quarantine_table: Table,
    rates: FailureRates,
    card: DataFrame,
    policy: RetryPolicy = TABLE_POLICY,
) -> None:
    """Append the priced real and synthetic attempts from incoming sessions.

    Invalid calls go to ``quarantine_table`` so that one bad record cannot stop the stream.
    """

    def route_batch(batch: MicroBatch) -> None:
        # Cache the flattened calls that feed both tables, so the payloads are read only once.
        with cached(batch.rows) as calls:
            valid_df = calls.filter(ACCEPTED).drop("reject_reason")
            attempts_table.append_batch(
                priced_attempts(valid_df, rates, card, policy), batch.id
            )
            quarantine_table.append_batch(calls.filter(REJECTED), batch.id)

    extra_columns = ("arrival_id", "span_index", *BOTH_MODEL_NAMES)
    calls = extract_calls(landing.read(schemas.ARRIVALS_SCHEMA), keep=extra_columns)
    landing.drain(
        validate_calls(calls, rates, card, DEFAULT_REJECT_REASONS).drop(COST),
        route_batch,
        attempts_table,
    )
