"""Synthetic failed attempts, for traces whose failed retries were removed before publication.

Calls are sampled with a probability calibrated by harness and model. Each selected call gets one
preceding failed attempt, flagged as synthetic, with the same prompt and no output. Random values
are derived from a hash of the call ID, so the transformations need no shuffle or state and produce
the same rows in batch and streaming queries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, floor, get, lit, when

from tracecost.errors import Refused
from tracecost.functions.draws import Crc32Draws, Draws, XxHashDraws
from tracecost.functions.outcomes import STATUS_ERROR, SYNTHETIC, outcome_state
from tracecost.functions.spans import RETRY_ATTEMPT_SUFFIX
from tracecost.functions.times import add_micros
from tracecost.operators.lookups import broadcast_if_small
from tracecost.operators.pricing import price, normalize_token_counts
from tracecost.operators.spans import with_timestamps
from tracecost.settings import FailureRates

# Error types assigned to synthetic attempts, with equal probability.
ERROR_TYPES = ("rate_limit", "timeout", "malformed_response")
FAILURE_MESSAGE = "synthetic_failure"

SELECTED = "is_selected_for_injection"
_DECISION = (
    "harness_rate",
    "model_rate",
    "relative_risk",
    "injection_probability",
    "hash_uniform",
    SELECTED,
)


@dataclass(frozen=True)
class RetryPolicy:
    """Options for how retries are sampled and how they affect the real call.

    ``delay_real`` delays a retried call by the duration of its retry. ``label_failures`` gives
    retries their own status message instead of copying the real call's.
    """

    draws: Draws = XxHashDraws()
    delay_real: bool = False
    label_failures: bool = True


TABLE_POLICY = RetryPolicy()
FILE_POLICY = RetryPolicy(Crc32Draws(), delay_real=True, label_failures=False)


def join_failure_rates(calls: DataFrame, rates: FailureRates) -> DataFrame:
    """Add ``harness_rate`` and ``model_rate``, each null where no rate is configured."""
    for join_key, rate_table in (("harness", rates.harnesses), ("model", rates.models)):
        columns = (f"{join_key} AS rated", f"failure_rate AS {join_key}_rate")
        lookup_df = broadcast_if_small(rate_table).selectExpr(*columns)
        calls = calls.join(lookup_df, expr(f"{join_key} = rated"), "left").drop("rated")
    return calls


def raw_relative_risk_sql(rates: FailureRates) -> str:
    """Return SQL for the ratio of ``model_rate`` to the mean model failure rate."""
    mean = rates.mean_model_rate
    if mean is None:
        return "DOUBLE(NULL)"
    if not mean > 0:
        raise Refused(f"the mean model failure rate must be positive, got {mean}")
    return f"(model_rate / {mean!r}D)"


def clip_sql(value: str, low: float, high: float) -> str:
    """Return SQL that clips a value to the bounds. Unlike least and greatest, it preserves null."""
    return f"IF({value} < {low}D, {low}D, IF({value} > {high}D, {high}D, {value}))"


def with_probability(calls: DataFrame, rates: FailureRates) -> DataFrame:
    """Add both rates, ``relative_risk`` and ``injection_probability``; missing rates yield null.

    Only marginal rates are known, so the harness rate is the baseline and is scaled by the model's
    relative risk. The risk is clipped so that one unreliable model cannot make retries almost
    certain.
    """
    calibration = rates.calibration
    risk = clip_sql(raw_relative_risk_sql(rates), *calibration.relative_risk_bounds)
    probability = clip_sql(
        "harness_rate * relative_risk", 0, calibration.injection_probability_cap
    )
    return (
        join_failure_rates(calls, rates)
        .withColumn("relative_risk", expr(risk))
        .withColumn("injection_probability", expr(probability))
    )


def with_selection(calls: DataFrame, rates: FailureRates, draws: Draws) -> DataFrame:
    """Apply `with_probability`, then add each call's uniform draw and retry selection flag."""
    return (
        with_probability(calls, rates)
        .withColumn("hash_uniform", draws.uniform("call_id"))
        .withColumn(
            SELECTED, expr("coalesce(hash_uniform < injection_probability, false)")
        )
    )


def calibration_audit(
    calls: DataFrame, rates: FailureRates, draws: Draws = XxHashDraws()
) -> DataFrame:
    """Return the inputs and result of retry selection for every real call, selected or not."""
    decisions = with_selection(calls, rates, draws)
    return decisions.selectExpr("call_id", "attempt_id", "harness", "model", *_DECISION)


def synthetic_retries(
    calls: DataFrame, rates: FailureRates, policy: RetryPolicy = TABLE_POLICY
) -> DataFrame:
    """Return only the synthetic failed attempts. Calls without a configured rate get none."""
    selected = with_selection(calls, rates, policy.draws).filter(SELECTED)
    return _rewrite_as_attempts(
        with_timestamps(selected).withColumn(SYNTHETIC, lit(True)), rates, policy
    )


def first_attempts(
    calls: DataFrame, rates: FailureRates, policy: RetryPolicy = TABLE_POLICY
) -> DataFrame:
    """Return one row per call: its synthetic retry if selected, otherwise the call itself.

    Calls without a configured rate are included.
    """
    decisions = with_selection(with_timestamps(calls), rates, policy.draws)
    return _rewrite_as_attempts(
        decisions.withColumn(SYNTHETIC, expr(f"{SELECTED} IS TRUE")), rates, policy
    )


def inject_retries(
    calls: DataFrame, rates: FailureRates, policy: RetryPolicy = TABLE_POLICY
) -> DataFrame:
    """Return all real calls plus their synthetic failed attempts, in a single pass.

    A call without a configured rate fails the query, since allowing it would silently undercount
    retries. Run `require_coverage` first to list all harnesses and models with no rate up front.
    """
    synthetic_flags = expr(f"""CASE
            WHEN injection_probability IS NULL THEN raise_error(
                format_string('no failure rate for harness %s or model %s', harness, model))
            WHEN {SELECTED} THEN array(true, false)
            ELSE array(false)
        END""")
    decisions = with_selection(with_timestamps(calls), rates, policy.draws)
    return _rewrite_as_attempts(
        decisions.withColumn(SYNTHETIC, explode(synthetic_flags)), rates, policy
    )


def priced_attempts(
    calls: DataFrame,
    rates: FailureRates,
    card: DataFrame,
    policy: RetryPolicy = TABLE_POLICY,
    *,
    fill_missing: bool = True,
) -> DataFrame:
    """Build the fact rows: real and synthetic attempts with their cost and ``outcome_state``.

    Pricing runs after injection, so a retry is charged for input tokens only.
    """
    attempts = inject_retries(calls, rates, policy)
    priced = price(attempts, card, keep_unpriced=True, fill_missing=fill_missing)
    return priced.withColumn("outcome_state", outcome_state())


def _error_type(draws: Draws) -> Column:
    index = floor(draws.uniform("call_id", "error_type") * len(ERROR_TYPES))
    return get(lit(list(ERROR_TYPES)), index.cast("int"))


def _rewrite_as_attempts(
    df: DataFrame, rates: FailureRates, policy: RetryPolicy
) -> DataFrame:
    """Convert rows flagged as synthetic into failed attempts that precede the real call.

    A retry ends one buffer interval before the call's start time, which is preserved as
    ``original_start_time``.
    """
    calibration = rates.calibration
    draws = policy.draws
    timing_columns = {
        "retry_micros": draws.micros(
            "call_id", "duration", calibration.retry_duration_seconds
        ),
        "buffer_micros": draws.micros(
            "call_id", "buffer", calibration.retry_buffer_seconds
        ),
    }
    retry_start = add_micros("start_time", "-(retry_micros + buffer_micros)")
    retry_end = add_micros("start_time", "-buffer_micros")
    delay = f"IF({SELECTED}, retry_micros, 0)" if policy.delay_real else "0"

    is_retry = col(SYNTHETIC)
    updates = {
        "start_time": when(is_retry, retry_start).otherwise(
            add_micros("start_time", delay)
        ),
        "end_time": when(is_retry, retry_end).otherwise(add_micros("end_time", delay)),
        "error_type": when(is_retry, _error_type(draws)),
        "original_start_time": col("start_time"),
    }
    # Validation checks supply calls without these columns, so only update the ones present.
    failure_values = {
        "attempt_id": f"concat(call_id, '{RETRY_ATTEMPT_SUFFIX}')",
        "status_code": STATUS_ERROR,
        "status_message": (
            f"'{FAILURE_MESSAGE}'" if policy.label_failures else "status_message"
        ),
        "output_tokens": 0,
        "output_message_length": 0,
    }
    for name in failure_values.keys() & df.columns:
        updates[name] = expr(f"IF({SYNTHETIC}, {failure_values[name]}, {name})")

    attempts = (
        normalize_token_counts(df).withColumns(timing_columns).withColumns(updates)
    )
    return attempts.drop(*timing_columns, *_DECISION)
