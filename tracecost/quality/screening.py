"""Flag invalid calls row by row, for batches too dirty to accept or reject as a whole."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tracecost.functions.money import COST
from tracecost.functions.times import instant
from tracecost.operators.pricing import price
from tracecost.operators.retries import join_failure_rates
from tracecost.settings import FailureRates

# Reasons a call cannot be converted to a priced attempt. The first matching reason is reported.
DEFAULT_REJECT_REASONS = {
    "null_id": "call_id IS NULL",
    "unknown_harness": "harness_rate IS NULL",
    "null_model": "model IS NULL",
    "unrated_model": "model_rate IS NULL",
    "unpriced_model": f"{COST} IS NULL",
    "bad_start": "start_instant IS NULL",
}
# The defaults, plus conditions that would fail the batch jobs' constraints and quality checks.
GATE_REJECT_REASONS = {
    **DEFAULT_REJECT_REASONS,
    "null_id": "task_id IS NULL OR run_id IS NULL OR call_id IS NULL",
    "negative_cost": f"{COST} < 0",
}

ACCEPTED = "reject_reason IS NULL"
REJECTED = "reject_reason IS NOT NULL"


def validate_calls(
    calls: DataFrame,
    rates: FailureRates,
    card: DataFrame,
    reasons: Mapping[str, str] = GATE_REJECT_REASONS,
) -> DataFrame:
    """Add the cost and a ``reject_reason`` (null for valid calls) to raw flattened calls.

    Timestamps remain strings so that the original values are available when fixing rejected calls.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in reasons.items()
    )
    return (
        price(join_failure_rates(calls, rates), card, keep_unpriced=True)
        .withColumn("start_instant", expr(instant("start_time")))
        .withColumn("reject_reason", expr(f"CASE {when_clauses} END"))
        .drop("harness_rate", "model_rate", "start_instant")
    )
