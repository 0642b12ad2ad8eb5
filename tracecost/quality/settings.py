"""Validate the settings lookup tables. A duplicate join key would duplicate every matching row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tracecost.quality.rules import not_null, require_rules
from tracecost.settings import FailureRates
from tracecost.sources.schemas import INPUT_PRICE_COL, OUTPUT_PRICE_COL


def _require_valid_lookup(
    df: DataFrame, key: str, rules: Mapping[str, str], subject: str
) -> None:
    counted_df = df.selectExpr("*", f"count(*) OVER (PARTITION BY {key}) AS entries")
    require_rules(
        counted_df,
        {**not_null(key), f"{key}_listed_once": "entries = 1", **rules},
        subject,
    )


def require_valid_rates(rates: FailureRates) -> None:
    """Raise if the failure rates have a null or duplicate key, or a rate outside [0, 1]."""
    rules = {"rate_is_a_share": "failure_rate BETWEEN 0 AND 1"}
    _require_valid_lookup(rates.harnesses, "harness", rules, "harness rates")
    _require_valid_lookup(rates.models, "model", rules, "model rates")


def require_valid_rate_card(card: DataFrame) -> None:
    """Raise if the rate card has a null or duplicate model, or a negative price."""
    rules = {
        "price_is_not_negative": f"least({INPUT_PRICE_COL}, {OUTPUT_PRICE_COL}, 0) = 0"
    }
    _require_valid_lookup(card, "model", rules, "rate card")
