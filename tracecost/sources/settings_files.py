"""Load failure rates, calibration and the rate card from YAML files (see ``examples/``)."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import yaml
from pyspark.sql import DataFrame, SparkSession

from tracecost.errors import Refused
from tracecost.settings import Calibration, FailureRates
from tracecost.sources import schemas
from tracecost.sources.frames import create_broadcastable_df
from tracecost.sources.storage import HadoopPath


def failure_rates(
    spark: SparkSession,
    harness_rates: Mapping[str, float],
    model_rates: Mapping[str, float],
    calibration: Calibration = Calibration(),
    fixed_mean: float | None = None,
) -> FailureRates:
    """Build `FailureRates` from mappings of harness and model names to failure rates."""
    harness_rows = [
        {"harness": name, "failure_rate": rate} for name, rate in harness_rates.items()
    ]
    model_rows = [
        {"model": name, "failure_rate": rate} for name, rate in model_rates.items()
    ]
    return FailureRates(
        create_broadcastable_df(spark, harness_rows, schemas.HARNESS_RATES_SCHEMA),
        create_broadcastable_df(spark, model_rows, schemas.MODEL_RATES_SCHEMA),
        calibration,
        fixed_mean,
    )


def rate_card(
    spark: SparkSession, prices_by_model: Mapping[str, Mapping[str, Any] | None]
) -> DataFrame:
    """Build a rate card from a mapping of models to prices. Missing prices become null."""
    records = [
        {**(prices or {}), "model": model} for model, prices in prices_by_model.items()
    ]
    return create_broadcastable_df(spark, records, schemas.RATE_CARD_SCHEMA)


def _load_settings(
    spark: SparkSession, path: str, *required_sections: str
) -> dict[str, Any]:
    config = yaml.safe_load(HadoopPath(spark, path).read_text()) or {}
    missing_sections = [
        section
        for section in required_sections
        if not isinstance(config.get(section), dict)
    ]
    if missing_sections:
        raise Refused(f"{path} has no section {', '.join(missing_sections)}")
    return config


def load_failure_rates(spark: SparkSession, path: str) -> FailureRates:
    config = _load_settings(spark, path, "harness_failure_rates", "model_failure_rates")
    calibration_kwargs = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in (config.get("injection_calibration") or {}).items()
    }
    unknown_keys = sorted(calibration_kwargs.keys() - vars(Calibration()).keys())
    if unknown_keys:
        raise Refused(
            f"{path} has unknown calibration settings: {', '.join(unknown_keys)}"
        )
    return failure_rates(
        spark,
        config["harness_failure_rates"],
        config["model_failure_rates"],
        Calibration(**calibration_kwargs),
        config.get("mean_model_rate"),
    )


def load_rate_card(spark: SparkSession, path: str) -> DataFrame:
    return rate_card(
        spark, _load_settings(spark, path, "model_pricing")["model_pricing"]
    )
