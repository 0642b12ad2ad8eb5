"""Ingest raw sessions, unmodified, into a table with enforced constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from tracecost import names
from tracecost.operators.lookups import broadcast_if_small
from tracecost.operators.slices import join_null_safe
from tracecost.quality.rules import count_violations, require_row_count, require_rules
from tracecost.quality.sessions import session_constraints, violations_by_shard
from tracecost.sources.files import read_raw
from tracecost.sources.storage import materialize
from tracecost.sources.tables import Table, Warehouse


def ingest_sessions(
    warehouse: Warehouse,
    source: str,
    harness_rates: DataFrame,
    *,
    table_name: str = names.SESSIONS,
    expected_rows: int | None = None,
) -> int:
    """Overwrite the sessions table with the files in ``source`` and return its row count.

    The existing table is left intact if any row violates a constraint, or if the written row count
    differs from ``expected_rows`` (default: the source row count).
    """
    table = warehouse.table(table_name)
    sessions = read_raw(warehouse.spark, source)
    constraints = {**table.constraints, **session_constraints(harness_rates)}
    source_count = require_rules(sessions, constraints, source)

    write_metrics = Observation()
    staged = table.stage(sessions.observe(write_metrics, expr("count(*) AS sessions")))
    expected_count = source_count if expected_rows is None else expected_rows
    written_count = require_row_count(
        write_metrics.get["sessions"], expected_count, table_name
    )
    table.replace(
        staged, obeying=constraints | store_known_harnesses(warehouse, harness_rates)
    )
    return written_count


def store_known_harnesses(
    warehouse: Warehouse, harness_rates: DataFrame
) -> dict[str, str]:
    """Overwrite the harness lookup table and return the session constraints that reference it."""
    lookup_table = warehouse.table(names.KNOWN_HARNESSES)
    lookup_table.replace(harness_rates.select("harness"))
    return session_constraints(lookup_table.name)


@dataclass(frozen=True)
class ConstraintRegistration:
    """Result of registering a constraint: ``added``, ``refused`` or ``skipped`` (already exists)."""

    outcome: str
    violating_rows: int = 0


def register_constraints(
    table: Table, rules: Mapping[str, str]
) -> dict[str, ConstraintRegistration]:
    """Add each rule as a table constraint if its name is new and all existing rows satisfy it.

    All new rules are validated in one scan, and a rejected rule does not block the others.
    """
    existing_rules = table.constraints
    new_rules = {
        name: rule for name, rule in rules.items() if name not in existing_rules
    }
    results = dict.fromkeys(rules, ConstraintRegistration("skipped"))
    for row in count_violations(table.read(), new_rules).collect() if new_rules else ():
        outcome = "refused" if row.violating_rows else "added"
        results[row.rule] = ConstraintRegistration(outcome, row.violating_rows)
    added_rules = {
        name: rule
        for name, rule in new_rules.items()
        if results[name].outcome == "added"
    }
    if added_rules:
        table.keep_constraints(added_rules)
    return results


def guarded_append(table: Table, arrivals: DataFrame) -> DataFrame:
    """Append the shards whose rows all satisfy the table's constraints, in a single write.

    Returns one row per shard with its row count, violation count per constraint and ``accepted``
    flag. The result rows for rejected shards are also saved to ``<table>_rejected_files``.
    Records whose ``arrival_id`` is already stored are skipped, which makes reruns idempotent.
    """
    results = violations_by_shard(arrivals, table.constraints)
    results = materialize(results, "shard-verdicts")
    accepted_shards = broadcast_if_small(results).filter("accepted").select("shard")
    valid_df = join_null_safe(arrivals, accepted_shards, ["shard"], "semi")
    if "arrival_id" in arrivals.columns:
        ids = arrivals.select("arrival_id")
        valid_df = valid_df.join(table.rows_with(ids, ids.schema), "arrival_id", "anti")
    table.append(valid_df)
    reject_log = table.beside(names.REJECTED_FILES)
    reject_log.append(
        results.filter("NOT accepted").subtract(
            reject_log.read_or_empty(results.schema)
        )
    )
    return results
