"""Compute call costs. Prices are joined on the exact model name, never on the provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType

from tracecost.functions.money import COST, known, token_cost
from tracecost.operators.lookups import broadcast_if_small
from tracecost.operators.spans import with_timestamps
from tracecost.sources.schemas import INPUT_PRICE_COL, OUTPUT_PRICE_COL

HAS_BOTH_PRICES = "(input_price IS NOT NULL AND output_price IS NOT NULL)"


def select_standard_prices(card: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``model``, ``input_price`` and ``output_price`` from a rate card or its revisions."""
    return card.selectExpr(
        "model",
        f"{known(INPUT_PRICE_COL)} AS input_price",
        f"{known(OUTPUT_PRICE_COL)} AS output_price",
        *extra_columns,
    )


def select_complete_prices(card: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply `select_standard_prices` and keep only the rows that have both prices."""
    return select_standard_prices(card, *extra_columns).filter(HAS_BOTH_PRICES)


def join_prices(
    calls: DataFrame, card: DataFrame, *, keep_unpriced: bool = False
) -> DataFrame:
    """Add ``input_price`` and ``output_price``. Calls missing either are dropped or get nulls."""
    prices = select_complete_prices(broadcast_if_small(card)).withColumnRenamed(
        "model", "priced_model"
    )
    join_type = "left" if keep_unpriced else "inner"
    return calls.join(prices, expr("model = priced_model"), join_type).drop(
        "priced_model"
    )


def price(
    calls: DataFrame,
    card: DataFrame,
    *,
    keep_unpriced: bool = False,
    fill_missing: bool = True,
) -> DataFrame:
    """Add ``execution_cost_usd``, computed from each row's tokens and its model's standard prices.

    Calls whose model is missing a price are dropped, or get a null cost with ``keep_unpriced``.
    Missing token counts are treated as 0, or make the cost null if ``fill_missing`` is false.
    """
    priced_df = join_prices(calls, card, keep_unpriced=keep_unpriced)
    cost_df = priced_df.withColumn(COST, token_cost(fill_missing=fill_missing))
    return cost_df.drop("input_price", "output_price")


def normalize_token_counts(calls: DataFrame) -> DataFrame:
    """Replace NaN token counts with null, so that missing values have a single representation."""
    double_cols = {
        field.name for field in calls.schema if isinstance(field.dataType, DoubleType)
    }
    token_cols = double_cols & {"input_tokens", "output_tokens"}
    return calls.withColumns({name: expr(known(name)) for name in token_cols})


def price_periods(revisions: DataFrame) -> DataFrame:
    """Return each complete price revision with its effective time range.

    ``effective_until`` is null for a model's latest revision. If revisions share an
    ``effective_from``, the highest ``change_id`` applies and the others get an empty range.
    """
    return select_complete_prices(revisions, "change_id", "effective_from").selectExpr(
        "*",
        """lead(effective_from) OVER (PARTITION BY model ORDER BY effective_from, change_id)
            AS effective_until""",
    )


def price_as_of(calls: DataFrame, card: DataFrame, revisions: DataFrame) -> DataFrame:
    """Add the cost and ``change_id`` using a point-in-time price join on each call's start time.

    Falls back to the rate card before a model's first revision or if the start time is unparseable.
    """
    periods = price_periods(broadcast_if_small(revisions)).withColumnsRenamed(
        {
            "model": "revised_model",
            "input_price": "revised_input",
            "output_price": "revised_output",
        }
    )
    join_condition = expr("""model = revised_model
        AND start_time >= effective_from
        AND (start_time < effective_until OR effective_until IS NULL)""")
    cost = token_cost(
        "coalesce(revised_input, input_price)", "coalesce(revised_output, output_price)"
    )
    return (
        join_prices(with_timestamps(calls), card, keep_unpriced=True)
        .join(periods, join_condition, "left")
        .withColumn(COST, cost)
        .drop("input_price", "output_price", *set(periods.columns) - {"change_id"})
    )
