"""Fit joint harness and model failure rates that match both observed marginals.

Given the model factors, each harness factor is determined by that harness's marginal total. The
model factors that also match the model marginals minimise a convex objective whose gradient is
fitted minus observed failures per model. Each gradient evaluation is one Spark job over the
materialized pairs, and only the parameters (one value per model) are collected to the driver.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tracecost.reports.calibration import failures_by_pair
from tracecost.sources.storage import materialize

TOLERANCE = 1e-12
MAX_STEPS = 10_000

# Additive smoothing: add 0.5 failures and 1 call to each pair so that no fitted rate is 0.
_TARGET = "sum(failed_calls + 0.5D)"
_FITTED = "sum((calls + 1) * fitted_rate)"
_LBFGS_HISTORY_SIZE = 100
_MAX_STEP_SIZE = 2.0


def joint_failure_rate_fit(calls: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return each pair's calls, failures and ``fitted_rate`` (harness factor * model factor)."""
    pairs = materialize(
        failures_by_pair(calls).withColumn("fitted_rate", lit(1.0)), "pairs"
    )
    model_totals = _aggregate_by_model(pairs)
    if not model_totals.num_rows:
        return pairs
    targets = model_totals["target"].to_numpy()

    def fit_rates(log_factors: np.ndarray) -> DataFrame:
        """Apply the model factors, then rescale the rates to match each harness's marginal."""
        model_factors = pa.table(
            {"model": model_totals["model"], "factor": np.exp(log_factors)}
        )
        rates = _apply_factors(
            pairs, calls.sparkSession.createDataFrame(model_factors), "model"
        )
        harness_factors = rates.groupBy("harness").agg(
            expr(f"{_TARGET} / {_FITTED} AS factor")
        )
        return _apply_factors(rates, harness_factors, "harness")

    def gradient(log_factors: np.ndarray) -> np.ndarray:
        return (
            _aggregate_by_model(fit_rates(log_factors))["fitted"].to_numpy() - targets
        )

    initial_params = np.log(targets / model_totals["fitted"].to_numpy())
    return fit_rates(
        _minimise_lbfgs(gradient, initial_params, targets, tolerance)
    ).select(pairs.columns)


def _aggregate_by_model(rates: DataFrame) -> pa.Table:
    agg_exprs = (expr(f"{_TARGET} AS target"), expr(f"{_FITTED} AS fitted"))
    return rates.groupBy("model").agg(*agg_exprs).toArrow().sort_by("model")


def _apply_factors(rates: DataFrame, factors: DataFrame, join_key: str) -> DataFrame:
    scaled = rates.join(factors, join_key).withColumn(
        "fitted_rate", expr("fitted_rate * factor")
    )
    return scaled.drop("factor")


def _minimise_lbfgs(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    params: np.ndarray,
    scale: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run L-BFGS until every gradient component, relative to ``scale``, is below ``tolerance``.

    Iterative proportional fitting would need thousands of iterations when few calls connect the
    harnesses and models.
    """
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    grad = grad_fn(params)
    step = _lbfgs_direction(grad, history, scale)
    for _ in range(MAX_STEPS):
        if np.abs(grad / scale).max() < tolerance:
            return params
        grad_diff = grad_fn(params + step) - grad
        if grad_diff @ step > -1.5 * (grad @ step):
            # Backtrack: the step went well past the minimum along the search direction.
            step = step * max(0.1, -(grad @ step) / (grad_diff @ step))
            continue
        if grad_diff @ step > 0:
            history.append((step, grad_diff))
        params, grad = params + step, grad + grad_diff
        step = _lbfgs_direction(grad, history, scale)
    raise ArithmeticError(f"the joint rates did not settle in {MAX_STEPS} steps")


def _lbfgs_direction(
    grad: np.ndarray, history: Sequence[tuple], scale: np.ndarray
) -> np.ndarray:
    """Compute the quasi-Newton step with the L-BFGS two-loop recursion, capping its size."""
    direction, alphas = -grad, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = direction / scale
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - grad_diff @ direction / (step @ grad_diff)
        )
    return direction / max(1, np.abs(direction).max() / _MAX_STEP_SIZE)
