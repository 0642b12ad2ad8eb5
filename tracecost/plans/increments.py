"""Incremental loads into stored tables. Each job is idempotent, so reruns add no duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tracecost import names
from tracecost.functions.money import COST, cast_decimals_to_double, ratio, usd_sum
from tracecost.functions.outcomes import CALL_OK
from tracecost.operators.pricing import price
from tracecost.operators.repeats import DELIVERY_ORDER, first_per_key
from tracecost.operators.spans import (
    extract_calls,
    flatten_keeping_sessions,
    flatten_spans,
    with_call_date,
)
from tracecost.quality.rules import all_rules_pass_sql, sql_text
from tracecost.sources.days import merge_daily_subtotals
from tracecost.sources.tables import Table, Warehouse
from tracecost.sources.versions import (
    deduplicate_arrival_keys,
    get_full_arrival_rows,
    keep_deliveries,
)

# Call fields required by the daily cost table.
DAILY_FIELDS = ("model", "input_tokens", "output_tokens", "status_code", "start_time")

_DAILY_KEYS = ["model", "call_date"]


def initialize_calls_table(table: Table, sessions: DataFrame) -> None:
    """Overwrite the table with one row per call id, keeping the lowest (task id, span index)."""
    calls = extract_calls(sessions, keep=["span_index"]).filter("call_id IS NOT NULL")
    table.replace(first_per_key(calls, "call_id", ["task_id", "span_index"]))


def merge_new_calls(table: Table, arrivals: DataFrame) -> None:
    """Insert the earliest record of each new call id. Existing rows are never updated."""
    order_cols = [*DELIVERY_ORDER, "span_index"]
    calls = extract_calls(arrivals, keep=order_cols).filter("call_id IS NOT NULL")
    call_ids = flatten_spans(arrivals, ["call_id"]).select("call_id")
    existing_ids = table.rows_with(call_ids, call_ids.schema)
    table.append(
        first_per_key(calls, "call_id", order_cols).join(
            existing_ids, "call_id", "anti"
        )
    )


def upsert_sessions(table: Table, arrivals: DataFrame) -> DataFrame:
    """Upsert the latest version of each session and return the rejected records.

    Records that violate a table constraint are quarantined in full in ``<table>_kept_out``, with
    the violations in ``broken_rules``. Stored rows track their arrival, so a late or replayed batch
    cannot restore an older version. ``row_state`` is null for rows from the initial load.
    """
    rules = {"session_id_not_null": "session_id IS NOT NULL", **table.constraints}
    violations_sql = ", ".join(
        f"IF({rule}, NULL, {sql_text(name)})" for name, rule in rules.items()
    )
    invalid_df = arrivals.selectExpr(
        "*", f"array_compact(array({violations_sql})) AS broken_rules"
    )
    invalid_df = invalid_df.filter("size(broken_rules) > 0")
    quarantine = table.beside(names.REJECTED_SUFFIX)
    ids = invalid_df.select("arrival_id")
    quarantine.append(
        invalid_df.join(quarantine.rows_with(ids, ids.schema), "arrival_id", "anti")
    )

    keep_deliveries(table, arrivals.filter(all_rules_pass_sql(rules)), latest=True)
    return invalid_df.select("arrival_id", "shard", "session_id", "broken_rules")


class DailyCosts:
    """Incrementally aggregate real calls and cost per model and day, without rereading old sessions.

    A ledger table holds each processed session's daily subtotals, with one partition per batch.
    The ledger is committed first, and the daily table records how many batches it includes. If a
    run fails between the two writes, the next run completes it without double counting a session.
    """

    def __init__(self, warehouse: Warehouse, card: DataFrame) -> None:
        self._ledger = warehouse.table(names.COUNTED_SESSIONS)
        self._days = warehouse.table(names.DAILY_COSTS)
        self._card = card

    def start(self, sessions: DataFrame) -> None:
        """Rebuild both tables from the given sessions, which must have unique ids."""
        staged_ledger = self._ledger.stage(self._contributions(sessions, 0))
        # Drop the daily table first so stale totals never remain alongside the new ledger.
        # If the run fails here, the next batch backfills the missing days.
        self._days.drop()
        self._ledger.replace(staged_ledger, batch_id="0")
        self._catch_up()

    def fold_in(self, arrivals: DataFrame) -> None:
        """Merge the earliest record of each new session, rewriting only the affected days."""
        batch_id = len(self._ledger.partitions())
        earliest_keys = deduplicate_arrival_keys(arrivals, latest=False)
        ids = earliest_keys.select("session_id")
        new_keys = earliest_keys.join(
            self._ledger.rows_with(ids, ids.schema), "session_id", "anti"
        )
        subtotals = self._contributions(
            get_full_arrival_rows(arrivals, new_keys), batch_id
        )
        self._ledger.append_batch(subtotals, str(batch_id))
        self._catch_up()

    def read(self) -> DataFrame:
        """Return the daily metrics. ``added_calls`` counts the calls loaded after `start`."""
        per_success = ratio("total_cost_usd", "successful_calls").alias(
            "cost_per_success"
        )
        total_cols = ("calls", "successful_calls", "total_cost_usd")
        return cast_decimals_to_double(self._days.read()).select(
            *_DAILY_KEYS, *total_cols, per_success, "added_calls"
        )

    def _catch_up(self) -> None:
        for batch_id in range(
            self._days.notes.get("folds", 0), len(self._ledger.partitions())
        ):
            subtotals = (
                self._ledger.read(str(batch_id)).filter("calls > 0").drop("session_id")
            )
            merge_daily_subtotals(
                self._days, subtotals, "call_date", ["model"], str(batch_id)
            )
            self._days.note(folds=batch_id + 1)

    def _contributions(self, sessions: DataFrame, batch_id: int) -> DataFrame:
        """Aggregate by session, model and day. Sessions with no valid calls get a row of zeros."""
        spans = flatten_keeping_sessions(sessions, DAILY_FIELDS)
        is_valid = f"call_date IS NOT NULL AND {COST} IS NOT NULL"
        return (
            price(with_call_date(spans), self._card, keep_unpriced=True)
            .groupBy("session_id", *_DAILY_KEYS)
            .agg(
                expr(f"count_if({is_valid}) AS calls"),
                expr(f"count_if({is_valid} AND {CALL_OK}) AS successful_calls"),
                usd_sum(where=is_valid).alias("total_cost_usd"),
                expr(f"count_if({is_valid} AND {batch_id} > 0) AS added_calls"),
            )
        )
