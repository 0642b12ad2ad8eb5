"""Build the priced attempts table and its calibration audit from stored sessions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from tracecost import names
from tracecost.functions.draws import Draws, XxHashDraws
from tracecost.functions.money import COST
from tracecost.functions.outcomes import REAL
from tracecost.functions.spans import CallField
from tracecost.operators.retries import (
    TABLE_POLICY,
    RetryPolicy,
    calibration_audit,
    first_attempts,
    priced_attempts,
)
from tracecost.operators.spans import (
    BOTH_MODEL_NAMES,
    LIGHT_FIELDS,
    extract_calls,
    flatten_spans,
)
from tracecost.overlap import run_concurrently
from tracecost.quality.coverage import require_valid_calls
from tracecost.quality.retries import TIMING_RULES
from tracecost.quality.rules import not_null, require_row_count
from tracecost.quality.screening import ACCEPTED, REJECTED, validate_calls
from tracecost.settings import FailureRates
from tracecost.sources.files import read_table
from tracecost.sources.storage import materialize
from tracecost.sources.tables import Table, Warehouse

# Validation and the audit need only these fields, so neither reads payload columns.
RETRY_DECISION_FIELDS = ("call_id", "attempt_id", "model", "start_time", "end_time")


def build_attempts(
    warehouse: Warehouse,
    rates: FailureRates,
    card: DataFrame,
    *,
    sessions_table: str = names.SESSIONS,
    attempts_table: str = names.ATTEMPTS,
    audit_table: str = names.AUDIT,
    policy: RetryPolicy = TABLE_POLICY,
    overrides: Mapping[str, CallField] | None = None,
    fill_missing: bool = True,
    expected_rows: int | None = None,
) -> int:
    """Overwrite the attempts and audit tables, and return the number of attempts.

    ``sessions_table`` may be any catalog table or view, given as ``database.name``. Coverage, IDs
    and retry timing are validated in one pass before anything is written, and both row counts are
    checked before either table is published. Payloads are read once, and no rows are shuffled.
    ``overrides`` is passed to `flatten_spans`, and ``fill_missing`` to `price`.
    """
    spark = warehouse.spark
    sessions = warehouse.table(sessions_table)
    without_payloads = read_table(sessions, RETRY_DECISION_FIELDS)
    decision_inputs = flatten_spans(without_payloads, RETRY_DECISION_FIELDS, overrides)
    rules = not_null("call_id") | TIMING_RULES
    require_valid_calls(
        first_attempts(decision_inputs, rates, policy),
        rules,
        sessions_table,
        rates,
        card,
    )

    with_payloads = read_table(sessions, LIGHT_FIELDS)
    calls = extract_calls(with_payloads, keep=BOTH_MODEL_NAMES, overrides=overrides)
    facts = priced_attempts(calls, rates, card, policy, fill_missing=fill_missing)
    attempts = warehouse.table(attempts_table)
    audit = warehouse.table(audit_table)
    decisions = calibration_audit(decision_inputs, rates, policy.draws)
    fact_metrics = Observation()
    audit_metrics = Observation()
    facts = facts.observe(
        fact_metrics, expr("count(*) AS total"), expr(f"count_if({REAL}) AS real")
    )
    staged_attempts, staged_audit = run_concurrently(
        spark,
        lambda: attempts.stage(facts),
        lambda: audit.stage(
            decisions.observe(audit_metrics, expr("count(*) AS total"))
        ),
    )
    attempt_count = require_row_count(
        fact_metrics.get["total"], expected_rows, attempts_table
    )
    require_row_count(audit_metrics.get["total"], fact_metrics.get["real"], audit_table)

    audit.replace(staged_audit)
    attempts.replace(staged_attempts)
    return attempt_count


def store_calibration_audit(
    table: Table, calls: DataFrame, rates: FailureRates, draws: Draws = XxHashDraws()
) -> None:
    """Overwrite only the audit table, after checking that it has one row per real call."""
    staged = table.stage(calibration_audit(calls, rates, draws))
    require_row_count(staged.rows.count(), calls.count(), table.name)
    table.replace(staged)


def quarantine_bad_calls(
    warehouse: Warehouse, arrivals: DataFrame, rates: FailureRates, card: DataFrame
) -> None:
    """Validate a delivery's calls and overwrite the accepted and quarantine tables.

    Valid calls are stored with their cost, and invalid calls with their reject reason.
    """
    calls = extract_calls(arrivals, keep=("arrival_id", "span_index"))
    validated = materialize(validate_calls(calls, rates, card), "screened-calls")
    accepted = warehouse.table(names.ACCEPTED_CALLS)
    quarantine = warehouse.table(names.QUARANTINE)
    staged_accepted = accepted.stage(validated.filter(ACCEPTED).drop("reject_reason"))
    staged_rejected = quarantine.stage(validated.filter(REJECTED).drop(COST))
    quarantine.replace(staged_rejected)
    accepted.replace(staged_accepted)
