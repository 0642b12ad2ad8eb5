"""Profile every column of a flat table, for validation against its data dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    nanvl,
    stack,
    struct,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from tracecost.functions.outcomes import SYNTHETIC
from tracecost.operators.slices import join_null_safe


def _normalize_value(field: StructField) -> Column:
    """Return the column with NaN converted to null and -0.0 normalized to 0.0."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return nanvl(field.name, lit(None)) + 0.0
    return col(field.name)


def column_profile(
    df: DataFrame, group_col: str = SYNTHETIC, entity_col: str = "task_id"
) -> DataFrame:
    """Compute missing and exact distinct counts, range and variation per column and group.

    Null and NaN count as missing. ``varying_tasks`` counts the entities with more than one value,
    treating all missing values as one; it is 0 for a column that is constant within each entity.
    Both passes pre-aggregate before the shuffle, so large entities and frequent values do not
    cause skew.
    """
    entity_aggs = []
    profile_structs = []
    stack_args = []
    for i, field in enumerate(df.schema):
        value = _normalize_value(field)
        is_empty = value == "" if isinstance(field.dataType, StringType) else lit(False)
        entity_aggs += [
            count(value).alias(f"known_{i}"),
            count_if(is_empty).alias(f"empty_{i}"),
            F.min(value).alias(f"least_{i}"),
            F.max(value).alias(f"most_{i}"),
        ]
        to_double = (
            "DOUBLE({})".format
            if isinstance(field.dataType, NumericType)
            else _null_double_sql
        )
        metrics = (
            "sum(unit_rows) AS row_count",
            f"sum(unit_rows - known_{i}) AS missing_values",
            f"sum(empty_{i}) AS empty_texts",
            f"{to_double(f'min(least_{i})')} AS min_number",
            f"{to_double(f'max(most_{i})')} AS max_number",
            f"count_if(least_{i} < most_{i} OR known_{i} NOT IN (0, unit_rows)) AS varying_tasks",
        )
        profile_structs.append(
            struct(lit(field.name).alias("column_name"), *map(expr, metrics))
        )
        stack_args += [lit(field.name), value.cast("string")]

    entity_stats = df.groupBy(group_col, entity_col).agg(
        count("*").alias("unit_rows"), *entity_aggs
    )
    profile = (
        entity_stats.groupBy(group_col)
        .agg(array(*profile_structs).alias("all"))
        .select(group_col, inline("all"))
    )
    unpivoted = df.select(
        group_col,
        stack(lit(len(profile_structs)), *stack_args).alias("column_name", "value"),
    )
    distinct_counts = unpivoted.groupBy(group_col, "column_name").agg(
        count_distinct("value").alias("distinct")
    )
    return join_null_safe(
        profile, distinct_counts, [group_col, "column_name"], "inner"
    ).select(
        "column_name",
        group_col,
        "row_count",
        "missing_values",
        "empty_texts",
        col("distinct").alias("distinct_values"),
        "min_number",
        "max_number",
        "varying_tasks",
    )


def _null_double_sql(_: str) -> str:
    return "DOUBLE(NULL)"
