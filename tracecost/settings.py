"""Configuration for the rate and timing of synthetic retries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tracecost.errors import Refused


@dataclass(frozen=True)
class Calibration:
    """Retry injection parameters that are modelling assumptions rather than measured rates."""

    relative_risk_bounds: tuple[float, float] = (0.5, 2.0)
    injection_probability_cap: float = 0.95
    drift_warning_threshold: float = 0.05
    retry_duration_seconds: tuple[float, float] = (1, 5)
    retry_buffer_seconds: tuple[float, float] = (1, 10)

    def __post_init__(self) -> None:
        for name in (
            "relative_risk_bounds",
            "retry_duration_seconds",
            "retry_buffer_seconds",
        ):
            low, high = getattr(self, name)
            if not 0 <= low <= high:
                raise Refused(
                    f"{name} must satisfy 0 <= low <= high, got {low} and {high}"
                )
        if not 0 <= self.injection_probability_cap <= 1:
            raise Refused("injection_probability_cap must lie between 0 and 1")


@dataclass(frozen=True)
class FailureRates:
    """Configured failure rates: ``(harness, failure_rate)`` and ``(model, failure_rate)`` tables.

    A model's relative risk is measured against the mean model rate. Set ``fixed_mean`` to pin that
    mean, so that adding a model does not change every other model's retries.
    """

    harnesses: DataFrame
    models: DataFrame
    calibration: Calibration = Calibration()
    fixed_mean: float | None = None

    @cached_property
    def mean_model_rate(self) -> float | None:
        """Return ``fixed_mean`` if set, otherwise the unweighted mean model failure rate.

        The mean includes unused models and is None if no models are configured.
        """
        if self.fixed_mean is not None:
            return self.fixed_mean
        # Average as decimals so that floating-point rounding does not depend on row order.
        exact_mean = "DOUBLE(avg(CAST(failure_rate AS DECIMAL(24, 20))))"
        return self.models.selectExpr(exact_mean).first()[0]
