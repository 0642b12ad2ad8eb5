"""Check that the failure rates and rate card cover every harness and model in the data.

Keys are matched exactly. Invalid settings that no call references are harmless and not reported.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tracecost.errors import Refused
from tracecost.operators.lookups import broadcast_if_small
from tracecost.operators.pricing import HAS_BOTH_PRICES, select_standard_prices
from tracecost.overlap import run_concurrently
from tracecost.quality.rules import raise_on_violations
from tracecost.settings import FailureRates
from tracecost.sources.storage import make_persistent_path, materialize

# Maximum number of keys listed per problem in a message.
MAX_NAMED_KEYS = 100

_IS_NON_NULL_MODEL = "kind = 'model' AND key_value IS NOT NULL"
# Error messages list the problems in this order.
_PROBLEMS = {
    "unknown_harness": "kind = 'harness' AND NOT has_rate",
    "null_model": "kind = 'model' AND key_value IS NULL",
    "unrated_model": f"{_IS_NON_NULL_MODEL} AND NOT has_rate",
    "unpriced_model": f"{_IS_NON_NULL_MODEL} AND price_state = 'missing'",
    "incompletely_priced_model": f"{_IS_NON_NULL_MODEL} AND price_state = 'incomplete'",
}
_UNPIVOT_KEYS = "stack(2, 'harness', harness, 'model', model) AS (kind, key_value)"


def _with_rate_state(keys: DataFrame, rates: FailureRates) -> DataFrame:
    for kind, rates_df in (("harness", rates.harnesses), ("model", rates.models)):
        lookup_df = (
            broadcast_if_small(rates_df).filter("failure_rate IS NOT NULL").select(kind)
        )
        keys = keys.join(
            lookup_df, expr(f"kind = '{kind}' AND key_value = {kind}"), "left"
        )
    has_rate = "harness IS NOT NULL OR model IS NOT NULL AS has_rate"
    return keys.selectExpr("* EXCEPT (harness, model)", has_rate)


def _with_price_state(keys: DataFrame, card: DataFrame) -> DataFrame:
    prices = select_standard_prices(broadcast_if_small(card))
    return keys.join(prices, expr("key_value = model"), "left").selectExpr(
        *keys.columns,
        f"""CASE
            WHEN kind = 'harness' THEN NULL
            WHEN model IS NULL THEN 'missing'
            WHEN {HAS_BOTH_PRICES} THEN 'complete'
            ELSE 'incomplete'
        END AS price_state""",
    )


def distinct_keys(calls: DataFrame) -> DataFrame:
    """Count calls and distinct sessions for each harness and each model, including null keys."""
    per_session = calls.groupBy("task_id", "harness", "model").count()
    return (
        per_session.selectExpr("task_id", "count", _UNPIVOT_KEYS)
        .groupBy("kind", "key_value")
        .agg(expr("sum(count) AS calls"), expr("count(DISTINCT task_id) AS sessions"))
    )


def key_coverage(calls: DataFrame, rates: FailureRates, card: DataFrame) -> DataFrame:
    """Flag whether each of the `distinct_keys` has a rate and, for models, both standard prices."""
    keys = _with_price_state(_with_rate_state(distinct_keys(calls), rates), card)
    return keys.selectExpr(
        "*", "has_rate AND coalesce(price_state = 'complete', true) AS covered"
    )


def find_unmapped_keys(
    calls: DataFrame, rates: FailureRates | None = None, card: DataFrame | None = None
) -> DataFrame:
    """Return ``problem`` and ``key_value`` per coverage gap. Omitted settings are not checked."""
    if rates is None:
        keys = calls.selectExpr(
            "'model' AS kind", "model AS key_value", "true AS has_rate"
        )
        keys = keys.distinct()
    else:
        keys = _with_rate_state(calls.selectExpr(_UNPIVOT_KEYS).distinct(), rates)
    if card is None:
        keys = keys.withColumn("price_state", lit("complete"))
    else:
        keys = _with_price_state(keys, card)
    problems_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in _PROBLEMS.items()
    )
    exploded_df = keys.selectExpr(
        f"explode(array({problems_sql})) AS problem", "key_value"
    )
    return exploded_df.filter("problem IS NOT NULL")


def describe_coverage_gaps(
    calls: DataFrame, rates: FailureRates | None = None, card: DataFrame | None = None
) -> str:
    """Format `find_unmapped_keys` as a one-line message, which is empty if there are no gaps.

    If a problem has too many keys to list, the message includes the number omitted and the path
    of a Parquet directory that contains all the gaps.
    """
    gaps = find_unmapped_keys(calls, rates, card)
    sample_rows = gaps.orderBy("key_value").take(MAX_NAMED_KEYS + 1)
    counts, footer = Counter(row.problem for row in sample_rows), []
    if len(sample_rows) > MAX_NAMED_KEYS:
        path = make_persistent_path(calls.sparkSession, "unmapped-keys")
        gaps.write.parquet(path)
        gaps = calls.sparkSession.read.parquet(path)
        footer = [f"all are listed in {path}"]
        counts = dict(gaps.groupBy("problem").count().collect())
        row_number = expr("row_number() OVER (PARTITION BY problem ORDER BY key_value)")
        sample_df = gaps.withColumn("place", row_number).filter(
            col("place") <= MAX_NAMED_KEYS
        )
        sample_rows = sample_df.orderBy("key_value").collect()

    def format_problem(problem: str) -> str:
        keys = [repr(row.key_value) for row in sample_rows if row.problem == problem]
        omitted = counts[problem] - len(keys)
        return f"{problem}: {', '.join(keys)}" + (
            f" and {omitted} more" if omitted else ""
        )

    return "; ".join(
        [
            *(format_problem(problem) for problem in _PROBLEMS if problem in counts),
            *footer,
        ]
    )


def require_coverage(
    calls: DataFrame, rates: FailureRates | None = None, card: DataFrame | None = None
) -> None:
    """Raise if the given settings do not cover the calls, listing unmapped harnesses and models."""
    gaps = describe_coverage_gaps(calls, rates, card)
    if gaps:
        raise Refused(f"the settings do not cover the data: {gaps}")


def require_valid_calls(
    calls: DataFrame,
    rules: Mapping[str, str],
    subject: str,
    rates: FailureRates,
    card: DataFrame | None = None,
) -> int:
    """Apply the `require_coverage` and then `require_rules` checks with one scan of the calls."""
    violation_flags = {
        name: expr(f"({rule}) IS NOT TRUE") for name, rule in rules.items()
    }
    summary_df = calls.select(
        "harness",
        "model",
        *(flag.alias(name) for name, flag in violation_flags.items()),
    )
    summary_df = materialize(summary_df.groupBy(summary_df.columns).count(), "gates")
    agg_exprs = ("sum(count)", *(f"sum(IF({name}, count, 0))" for name in rules))
    _, (total, *violations) = run_concurrently(
        calls.sparkSession,
        lambda: require_coverage(summary_df, rates, card),
        summary_df.selectExpr(*agg_exprs).first,
    )
    raise_on_violations(dict(zip(rules, violations)), subject)
    return total or 0
