"""Call-level outcome predicates. The ``success`` column instead records task-level success."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# OpenTelemetry span status codes; 0 means unset.
STATUS_OK = 1
STATUS_ERROR = 2

# SQL predicates that never evaluate to null. An unset or missing status counts as a failure.
CALL_OK = f"(status_code <=> {STATUS_OK})"
CALL_FAILED = f"(NOT {CALL_OK})"
SYNTHETIC = "is_synthetic_retry"
REAL = f"(NOT {SYNTHETIC})"
SUCCESSFUL = f"({REAL} AND {CALL_OK})"
SOLVED = "(success <=> true)"


def outcome_state() -> Column:
    """Return ``SUCCESS`` for a real attempt with an OK status and ``FAILED`` otherwise."""
    return expr(f"IF({SUCCESSFUL}, 'SUCCESS', 'FAILED')")
