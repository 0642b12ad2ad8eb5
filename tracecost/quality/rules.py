"""Named row-level validation rules, written as SQL predicates and evaluated in a single scan."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tracecost.errors import Refused


def not_null(*columns: str) -> dict[str, str]:
    """Build a not-null rule for each column, named ``<column>_not_null``."""
    return {f"{column}_not_null": f"{column} IS NOT NULL" for column in columns}


def sql_text(value: str) -> str:
    """Quote a string as a SQL literal. Braces are escaped so Spark does not expand ``${name}``."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"


def all_rules_pass_sql(rules: Mapping[str, str]) -> str:
    """Build a SQL predicate that is true if a row passes every rule, else false (never null)."""
    return "(" + " AND ".join(f"({rule}) IS TRUE" for rule in rules.values()) + ")"


def count_violations(
    df: DataFrame, rules: Mapping[str, str], *, null_passes: bool = False
) -> DataFrame:
    """Return ``rule_no`` (1-based), ``rule``, ``checked_rows`` and ``violating_rows`` per rule.

    A rule that evaluates to null counts as a violation unless ``null_passes`` is set.
    """
    violation_test = "IS FALSE" if null_passes else "IS NOT TRUE"
    structs_sql = ", ".join(f"""struct(
            {rule_no} AS rule_no,
            {sql_text(name)} AS rule,
            count(*) AS checked_rows,
            count_if(({rule}) {violation_test}) AS violating_rows
        )""" for rule_no, (name, rule) in enumerate(rules.items(), start=1))
    return df.selectExpr(f"array({structs_sql}) AS results").selectExpr(
        "inline(results)"
    )


def require_rules(df: DataFrame, rules: Mapping[str, str], subject: str) -> int:
    """Return the row count, or raise with per-rule violation counts if any row fails a rule."""
    results = count_violations(df, rules).collect()
    raise_on_violations({row.rule: row.violating_rows for row in results}, subject)
    return results[0].checked_rows


def raise_on_violations(counts: Mapping[str, int | None], subject: str) -> None:
    """Raise `Refused` if any rule has a nonzero violation count."""
    errors = [f"{count} rows break {rule}" for rule, count in counts.items() if count]
    if errors:
        raise Refused(f"{subject}: {', '.join(errors)}")


def require_row_count(actual: int, expected: int | None, subject: str) -> int:
    """Return the actual row count, or raise if ``expected`` is given and differs from it."""
    if expected is not None and actual != expected:
        raise Refused(f"{subject}: found {actual} rows, expected {expected}")
    return actual
