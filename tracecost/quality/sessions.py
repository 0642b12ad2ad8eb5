"""Checks on nested sessions: constraints, schema, grain and span counts after flattening."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tracecost.errors import Refused
from tracecost.functions.spans import span_count, sum_over_spans
from tracecost.operators.lookups import broadcast_if_small
from tracecost.operators.spans import flatten_spans
from tracecost.operators.subtotals import outer_join_totals
from tracecost.quality.rules import not_null, require_rules, sql_text
from tracecost.sources.schemas import SESSION_RECORD_SCHEMA
from tracecost.sources.storage import generate_unique_name


def session_constraints(known_harnesses: DataFrame | str) -> dict[str, str]:
    """Return the constraints for stored sessions: non-null ids and a known harness.

    ``known_harnesses`` is a lookup DataFrame or the name of a catalog table, which is reread on
    each check. Numeric columns are unconstrained because the raw table preserves values as
    reported, even implausible ones.
    """
    if isinstance(known_harnesses, DataFrame):
        view_name = f"harnesses_{generate_unique_name()}"
        broadcast_if_small(known_harnesses).createTempView(view_name)
        return session_constraints(view_name)
    harness_rule = f"harness IN (SELECT harness FROM {known_harnesses})"
    return {**not_null("session_id", "run_id"), "harness_known_value": harness_rule}


def violations_by_shard(sessions: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return ``offered_rows``, per-rule violation counts and an ``accepted`` flag per shard."""
    counts = [
        expr(f"count_if(({rule}) IS NOT TRUE) AS `{name}`")
        for name, rule in rules.items()
    ]
    accepted_sql = " AND ".join(["true", *(f"`{name}` = 0" for name in rules)])
    shard_counts = sessions.groupBy("shard").agg(
        expr("count(*) AS offered_rows"), *counts
    )
    return shard_counts.withColumn("accepted", expr(accepted_sql))


def check_schema_and_grain(
    df: DataFrame,
    columns: Collection[str] = tuple(SESSION_RECORD_SCHEMA.names),
    key: str = "session_id",
) -> DataFrame:
    """Return one row with missing and extra columns, and whether ``key`` is unique and non-null."""
    expected, actual = set(columns), set(df.columns)
    return (
        df.groupBy(col(key).alias("key"))
        .count()
        .selectExpr(
            f"{sql_text(','.join(sorted(expected - actual)))} AS missing_columns",
            f"{sql_text(','.join(sorted(actual - expected)))} AS extra_columns",
            "coalesce(sum(count), 0) AS row_count",
            "coalesce(sum(IF(key IS NULL, count, 0)), 0) AS null_keys",
            "count(key) AS distinct_keys",
            "count_if(key IS NOT NULL AND count > 1) AS repeated_keys",
        )
        .withColumn("grain_ok", expr("row_count = distinct_keys"))
    )


def require_schema_and_grain(
    df: DataFrame,
    columns: Collection[str] = tuple(SESSION_RECORD_SCHEMA.names),
    key: str = "session_id",
    expected_rows: int | None = None,
) -> None:
    """Raise on missing or extra columns, null or duplicate keys, or an unexpected row count."""
    result = check_schema_and_grain(df, columns, key).first()
    check_names = ("missing_columns", "extra_columns", "null_keys", "repeated_keys")
    errors = [f"{name}: {result[name]}" for name in check_names if result[name]]
    if expected_rows is not None and result.row_count != expected_rows:
        errors.append(f"found {result.row_count} rows, expected {expected_rows}")
    if errors:
        raise Refused("; ".join(errors))


def span_conservation(sessions: DataFrame, calls: DataFrame | None = None) -> DataFrame:
    """Compare the nested span count with the flattened call count for each shard.

    Pass stored ``calls`` to audit a completed stage; by default the sessions are flattened here.
    """
    if calls is None:
        calls = flatten_spans(sessions, ["call_id"])
    span_counts = (
        sessions.withColumns(
            {"listed": span_count(), "nulls": sum_over_spans("INT(span IS NULL)")}
        )
        .groupBy("shard")
        .agg(
            expr("count(*) AS sessions"),
            expr("count_if(listed = nulls) AS sessions_without_calls"),
            expr("sum(listed) AS listed_spans"),
            expr("sum(nulls) AS null_spans"),
        )
    )
    call_counts = calls.groupBy("shard").agg(
        expr("count(*) AS call_rows"),
        expr("count(DISTINCT call_id) AS distinct_call_ids"),
    )
    joined_df = outer_join_totals(span_counts, call_counts, "shard")
    return joined_df.withColumn(
        "conserved", expr("call_rows + null_spans = listed_spans")
    )


def require_matching_span_counts(sessions: DataFrame, calls: DataFrame) -> None:
    """Raise if any shard's flattened call count differs from its non-null span count."""
    require_rules(
        span_conservation(sessions, calls), {"span_conservation": "conserved"}, "shards"
    )
