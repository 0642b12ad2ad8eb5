"""Predict call failure and task success using only features known before the outcome.

The holdout split is by task to avoid leakage, since calls within a task are correlated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecost.estimates.logistic import fit_logistic
from tracecost.functions.draws import is_holdout
from tracecost.functions.outcomes import CALL_FAILED, STATUS_OK
from tracecost.functions.spans import span_field_sql
from tracecost.operators.running import (
    with_running_by_start_time,
    running_row_number,
    previous_value,
    running_sum,
)
from tracecost.sources.storage import materialize

EARLY_CALLS = 3
# Call fields required by `early_task_success_model`.
EARLY_FIELDS = ("model", "status_code", "input_tokens")

_BENCHMARK_SQL = "lower(trim(benchmark))"


def _log2_ratio_sql(size: str, baseline: int) -> str:
    """Return SQL for log2(size / baseline) to the nearest 0.5; null unless the size is positive."""
    return f"IF({size} > 0, rint(2 * log2({size} / {baseline})) / 2, NULL)"


def call_failure_model(calls: DataFrame) -> DataFrame:
    """Predict each distinct call's failure probability from its request and its task's history."""
    request_features = {
        "harness": "harness",
        "model": "model",
        "provider": "provider",
        "benchmark": _BENCHMARK_SQL,
        "tools": "has_tool_definitions",
        "prompt_size": _log2_ratio_sql("input_message_length", 65_536),
    }
    ordered_calls = with_running_by_start_time(
        calls,
        ["task_id"],
        "call_id",
        [
            f"{CALL_FAILED} AS failed",
            *(f"{expr} AS {name}" for name, expr in request_features.items()),
        ],
        call_no=running_row_number(),
        failures=running_sum("INT(failed)"),
        previous_failed=previous_value("failed"),
        previous_start=previous_value("start_time"),
    )

    # Avoid leakage: a call with a tied or null start time cannot have observed the previous call.
    has_history = "previous_start < start_time"
    past_failure_rate = "(failures - INT(failed)) / (call_no + 1)"
    examples = ordered_calls.withColumn("is_holdout", is_holdout("task_id")).selectExpr(
        "call_id",
        "failed",
        "is_holdout",
        *request_features,
        f"IF({has_history}, previous_failed, NULL) AS after_failure",
        f"IF({has_history}, rint(8 * {past_failure_rate}) / 8, NULL) AS failing_share",
    )
    examples = materialize(examples, "call-features")
    model = fit_logistic(
        examples.filter("NOT is_holdout"),
        "failed",
        categories=(
            "harness",
            "model",
            "provider",
            "benchmark",
            "tools",
            "after_failure",
        ),
        numbers=("prompt_size", "failing_share"),
    )
    scored = model.with_probability(examples, "failure_probability")
    return scored.select("call_id", "failed", "is_holdout", "failure_probability")


def early_task_success_model(sessions: DataFrame) -> DataFrame:
    """Predict each session's solve probability from its configuration and first three calls."""
    early_spans = f"slice(filter(spans, span -> span IS NOT NULL), 1, {EARLY_CALLS})"

    def first_non_null(field: str) -> str:
        return (
            f"get(array_compact(transform(early, span -> {span_field_sql(field)})), 0)"
        )

    is_failed = f"NOT ({span_field_sql('status_code')} <=> {STATUS_OK})"
    flagged = sessions.withColumns(
        {"early": F.expr(early_spans), "is_holdout": is_holdout("session_id")}
    )
    examples = flagged.selectExpr(
        "session_id",
        "success",
        "is_holdout",
        "harness",
        "benchmark_subset",
        f"{_BENCHMARK_SQL} AS benchmark",
        f"{first_non_null('model')} AS model",
        f"{_log2_ratio_sql(first_non_null('input_tokens'), 8_192)} AS prompt_size",
        f"array_size(filter(early, span -> {is_failed})) AS failures",
    )
    model = fit_logistic(
        examples.filter("NOT is_holdout AND success IS NOT NULL"),
        "success",
        categories=("harness", "benchmark", "benchmark_subset", "model"),
        numbers=("prompt_size", "failures"),
    )
    scored = model.with_probability(examples, "solve_probability")
    return scored.select("session_id", "success", "is_holdout", "solve_probability")
