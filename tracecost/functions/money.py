"""Exact cost arithmetic, independent of summation order and data volume.

Floating-point sums depend on partitioning, which would make rankings, rounded ratios and
reconciliations nondeterministic. Costs are therefore summed as integer picodollars (1e-12 USD):
a per-million-token price with up to six decimals is a whole number of picodollars per token.
Row-level costs are doubles, aggregates are decimals, and reports cast back to double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType

COST = "execution_cost_usd"
USD = "DECIMAL(28, 12)"
HIGH_UNIT = 2**20


def known(number: str) -> str:
    """Return SQL casting a number to double, with NaN (pandas' missing value) mapped to null."""
    return f"nanvl(CAST({number} AS DOUBLE), NULL)"


def or_zero(number: str) -> str:
    """Return SQL casting a number to double, with null and NaN mapped to 0."""
    return f"coalesce({known(number)}, 0)"


def token_cost_sql(
    input_price: str = "input_price",
    output_price: str = "output_price",
    *,
    input_tokens: str = "input_tokens",
    output_tokens: str = "output_tokens",
    fill_missing: bool = True,
) -> str:
    """Return SQL for the token cost in USD at per-million prices; null if either price is null.

    Missing token counts are treated as 0, or make the cost null if ``fill_missing`` is false.
    """
    to_double = or_zero if fill_missing else known
    return (
        f"({to_double(input_tokens)} * {_picodollars_per_token(input_price)}"
        f" + {to_double(output_tokens)} * {_picodollars_per_token(output_price)}) / 1e12"
    )


def _picodollars_per_token(price: str) -> str:
    """Return SQL for picodollars per token, removing float error if the price has <= 6 decimals."""
    scaled = f"({price} * 1e6)"
    return f"IF(rint({scaled}) / 1e6 = {price}, rint({scaled}), {scaled})"


def token_cost(*prices: str, **options: str | bool) -> Column:
    """Return `token_cost_sql` as a Column."""
    return expr(token_cost_sql(*prices, **options))


def picodollar_parts(cost: str) -> tuple[str, str]:
    """Return SQL splitting a cost's picodollars into BIGINT quotient and remainder by `HIGH_UNIT`.

    A single BIGINT of picodollars would overflow at about nine million dollars, and casting each
    cost to a decimal makes the sum about four times slower.
    """
    picodollars = f"rint(({cost}) * 1e12)"
    high = f"floor({picodollars} / {HIGH_UNIT})"
    return high, f"CAST({picodollars} - {high} * {HIGH_UNIT}D AS BIGINT)"


def usd_sum(cost: str = COST, where: str | None = None) -> Column:
    """Aggregate row-level costs into an exact decimal sum; 0 for empty input."""
    high, low = picodollar_parts(f"IF({where}, {cost}, NULL)" if where else cost)
    total = f"sum({high}) * {HIGH_UNIT / 1e12:.12f} + sum({low}) * {1e-12:.12f}"
    return expr(f"CAST(coalesce({total}, 0) AS {USD})")


def usd_total(subtotal: str, where: str | None = None) -> Column:
    """Aggregate decimal subtotals from `usd_sum` into a total; 0 for empty input."""
    value = f"IF({where}, {subtotal}, NULL)" if where else subtotal
    return expr(f"CAST(coalesce(sum({value}), 0) AS {USD})")


def rounded_ratio(total: str, count: str) -> Column:
    """Divide a decimal total by a count, rounding half up to six places; null if the count is 0."""
    return expr(f"round(try_divide(CAST({total} AS {USD}), {count}), 6)")


def ratio(numerator: str, denominator: str) -> Column:
    """Return the unrounded quotient as a double; null if the denominator is 0."""
    return expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Apply this as the last step of a report."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: expr(f"CAST({name} AS DOUBLE)") for name in decimal_cols}
    )
