"""Incrementally update attempts and marts, with work proportional to the size of each delivery."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tracecost import names
from tracecost.functions.money import COST
from tracecost.operators import marts
from tracecost.operators.lookups import prepare_filter_keys
from tracecost.operators.retries import TABLE_POLICY, RetryPolicy, priced_attempts
from tracecost.operators.slices import join_null_safe
from tracecost.operators.spans import (
    BOTH_MODEL_NAMES,
    LIGHT_FIELDS,
    extract_calls,
    with_call_date,
)
from tracecost.operators.subtotals import merge_subtotals
from tracecost.overlap import run_concurrently
from tracecost.plans.increments import upsert_sessions
from tracecost.plans.ingest import store_known_harnesses
from tracecost.quality.screening import (
    ACCEPTED,
    REJECTED,
    DEFAULT_REJECT_REASONS,
    validate_calls,
)
from tracecost.settings import FailureRates
from tracecost.sources.files import read_table
from tracecost.sources.storage import materialize
from tracecost.sources.tables import Warehouse
from tracecost.sources.versions import CURRENT_SESSIONS_SQL, SUPERSEDED_ARRIVALS_SQL

_GROUP_KEYS = ["model", "harness", "call_date"]
_INITIAL_LOAD_COLUMNS = (
    "0 AS revision",
    "false AS displaces",
    "BIGINT(NULL) AS arrival_id",
    "BIGINT(NULL) AS displaced_arrival_id",
)


class IncrementalWarehouse:
    """Keeps sessions, attempts and marts up to date with new, resent and regraded sessions.

    The sessions stored from a delivery form a numbered revision. Each revision appends its
    attempts, along with its additions to and retractions from the mart subtotals. A view filters
    out the attempts of superseded sessions, and the marts are rebuilt from the subtotals alone.
    Subtotals are a revision's last write, so the next run completes an interrupted revision.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        rates: FailureRates,
        card: DataFrame,
        policy: RetryPolicy = TABLE_POLICY,
    ) -> None:
        self._warehouse = warehouse
        self._rates = rates
        self._card = card
        self._policy = policy
        self._sessions = warehouse.table(names.SESSIONS)
        self._attempts = warehouse.table(names.ATTEMPTS)
        self._quarantine = self._attempts.beside(names.REJECTED_SUFFIX)
        self._subtotals = warehouse.table(names.MART_SUBTOTALS)

    def start(self, sessions: DataFrame) -> None:
        """Run a full refresh from validated sessions with unique IDs."""
        staged = self._sessions.stage(sessions.selectExpr("*", *_INITIAL_LOAD_COLUMNS))
        for derived_table in (self._subtotals, self._attempts, self._quarantine):
            derived_table.drop()
        self._sessions.replace(staged)
        self._sessions.show_only(CURRENT_SESSIONS_SQL)
        self._catch_up()

    def apply(self, arrivals: DataFrame) -> DataFrame:
        """Upsert a delivery with `upsert_sessions` and return the rejected arrivals.

        Calls that cannot be converted to attempts are quarantined in ``attempts_kept_out``.
        """
        constraints = store_known_harnesses(self._warehouse, self._rates.harnesses)
        self._sessions.keep_constraints(constraints)
        versioned = arrivals.withColumn("revision", lit(self._last_revision() + 1))
        rejected = upsert_sessions(self._sessions, versioned)
        self._catch_up()
        return rejected

    def _last_revision(self) -> int:
        return self._sessions.base.read().agg(F.max("revision")).first()[0] or 0

    def _catch_up(self) -> None:
        for revision in range(
            len(self._subtotals.partitions()), self._last_revision() + 1
        ):
            self._derive(revision)
        self._publish_marts()

    def _derive(self, revision: int) -> None:
        versions = self._sessions.base
        batch_id = str(revision)
        sessions = read_table(versions, LIGHT_FIELDS).filter(f"revision = {revision}")
        calls = extract_calls(
            sessions, keep=("arrival_id", "span_index", *BOTH_MODEL_NAMES)
        )
        calls = validate_calls(
            calls, self._rates, self._card, DEFAULT_REJECT_REASONS
        ).drop(COST)
        calls = materialize(calls, "screened-calls")
        valid_calls = calls.filter(ACCEPTED).drop("reject_reason")
        attempts = priced_attempts(valid_calls, self._rates, self._card, self._policy)
        run_concurrently(
            self._warehouse.spark,
            partial(self._quarantine.append_batch, calls.filter(REJECTED), batch_id),
            partial(self._attempts.append_batch, attempts, batch_id),
        )
        self._attempts.show_only(
            f"""SELECT * FROM {{rows}} LEFT ANTI JOIN ({SUPERSEDED_ARRIVALS_SQL.format(rows=versions.name)})
            ON task_id = session_id AND arrival_id <=> displaced_arrival_id"""
        )

        join_keys = ["task_id", "arrival_id"]
        superseded = sessions.filter("displaces").select(
            "session_id", "displaced_arrival_id"
        )
        base_table = self._attempts.base
        retracted = _subtotals(
            join_null_safe(
                base_table.read(),
                prepare_filter_keys(superseded.toDF(*join_keys)),
                join_keys,
                "semi",
            )
        )
        negated = retracted.selectExpr(
            *(c if c in _GROUP_KEYS else f"-{c}" for c in retracted.columns)
        )
        self._subtotals.append_batch(
            _subtotals(base_table.read(batch_id)).union(negated), batch_id
        )

    def _publish_marts(self) -> None:
        deltas = self._subtotals.read()
        session_totals = merge_subtotals(deltas.select(*marts.SESSION_COUNTS), [])
        costs = deltas.drop(*marts.SESSION_COUNTS)
        model_harness_costs = merge_subtotals(
            costs.drop("call_date"), ["model", "harness"]
        ).filter("total_calls > 0")
        daily_costs = merge_subtotals(costs.drop("harness"), ["model", "call_date"])
        daily_costs = daily_costs.filter(
            "total_calls > 0 AND call_date IS NOT NULL"
        ).withColumnsRenamed(
            {
                "total_cost_usd": "daily_total_cost",
                "successful_calls": "daily_successful_calls",
            }
        )
        mart_dfs = {
            names.COST_MART: marts.with_cost_ratios(model_harness_costs),
            names.ANOMALY_MART: marts.flag_anomalies(daily_costs),
            names.RECONCILIATION_MART: marts.with_mismatch_rate(session_totals),
        }
        jobs = (
            partial(self._warehouse.table(name).replace, df)
            for name, df in mart_dfs.items()
        )
        run_concurrently(self._warehouse.spark, *jobs)


def _subtotals(attempts: DataFrame) -> DataFrame:
    """Compute mart subtotals from the attempts of complete sessions.

    Returns one cost row per model, harness and day, plus one row of session counts.
    """
    costs = marts.cost_subtotals(with_call_date(attempts), *_GROUP_KEYS)
    return costs.unionByName(marts.session_counts(attempts), allowMissingColumns=True)
