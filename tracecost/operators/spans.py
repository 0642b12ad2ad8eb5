"""Flatten nested sessions into calls. All transformations are row-wise and support streaming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

from tracecost.functions.spans import CALL_FIELDS, CallField, span_field_sql
from tracecost.functions.times import instant, micros_between, utc_date
from tracecost.sources.schemas import prune_span_schema, merge_schemas, with_span_type

# Default fields extracted from each span. Includes payload sizes but not the payloads themselves.
LIGHT_FIELDS = (
    "trace_id",
    "call_id",
    "attempt_id",
    "span_name",
    "start_time",
    "end_time",
    "status_code",
    "status_message",
    "model",
    "input_tokens",
    "output_tokens",
    "provider",
    "input_message_length",
    "output_message_length",
    "has_tool_definitions",
)
BOTH_MODEL_NAMES = ("model_request", "model_response")
# Session-level columns. They are repeated on every call in the session, so never sum across calls.
SESSION_VALUES = ("harness", "benchmark", "success", "agent_cost", "execution_time")


def explode_spans(sessions: DataFrame) -> DataFrame:
    """Return one row per non-null span: session columns, a 0-based ``span_index`` and ``span``."""
    spans = sessions.selectExpr(
        "* EXCEPT (spans)", "posexplode(spans) AS (span_index, span)"
    )
    return spans.filter("span IS NOT NULL")


def conform_spans(
    sessions: DataFrame, fields: Sequence[str] = LIGHT_FIELDS
) -> DataFrame:
    """Add any missing span fields required by the given call columns, filled with nulls."""
    schema = sessions.schema
    actual_type = schema["spans"].dataType
    required_type = prune_span_schema(schema, fields)["spans"].dataType
    merged_type = merge_schemas(actual_type, required_type, strict=False)
    if merged_type.simpleString() == actual_type.simpleString():
        return sessions
    return sessions.to(with_span_type(schema, merged_type.elementType))


def flatten_spans(
    sessions: DataFrame,
    fields: Sequence[str] = LIGHT_FIELDS,
    overrides: Mapping[str, CallField] | None = None,
) -> DataFrame:
    """Return one call per non-null span: session columns, ``span_index`` and the given fields.

    ``session_id`` is renamed to ``task_id``. ``overrides`` replaces individual field definitions.
    """
    definitions = {**CALL_FIELDS, **(overrides or {})}
    columns = [f"{definitions[name].of('span')} AS {name}" for name in fields]
    calls = explode_spans(conform_spans(sessions, fields)).selectExpr(
        "* EXCEPT (span)", *columns
    )
    return calls.withColumnRenamed("session_id", "task_id")


def flatten_keeping_sessions(sessions: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Flatten like `flatten_spans`, but keep at least one row per session so it can be counted.

    Null spans and empty arrays produce rows with null fields and ``is_call`` set to false.
    """
    spans = sessions.selectExpr("* EXCEPT (spans)", "explode_outer(spans) AS span")
    columns = [f"{span_field_sql(name)} AS {name}" for name in fields]
    return spans.selectExpr("* EXCEPT (span)", "span IS NOT NULL AS is_call", *columns)


def extract_calls(
    sessions: DataFrame,
    *,
    keep: Sequence[str] = (),
    overrides: Mapping[str, CallField] | None = None,
) -> DataFrame:
    """Return calls in the standard flat schema, plus session columns or call fields in ``keep``."""
    fields = [*LIGHT_FIELDS, *(name for name in keep if name in CALL_FIELDS)]
    calls = flatten_spans(sessions, fields, overrides)
    return calls.selectExpr(*keep, "task_id", "run_id", *LIGHT_FIELDS, *SESSION_VALUES)


def _text_columns(calls: DataFrame) -> set[str]:
    return {
        field.name for field in calls.schema if isinstance(field.dataType, StringType)
    }


def with_timestamps(calls: DataFrame) -> DataFrame:
    """Parse ``start_time`` and ``end_time`` if they are strings; unparseable values become null."""
    string_columns = _text_columns(calls) & {"start_time", "end_time"}
    return calls.withColumns({name: expr(instant(name)) for name in string_columns})


def with_call_date(calls: DataFrame) -> DataFrame:
    """Parse timestamps and add ``call_date``, the UTC date of ``start_time``."""
    return with_timestamps(calls).withColumn("call_date", expr(utc_date("start_time")))


def filter_dated_calls(calls: DataFrame) -> DataFrame:
    """Apply `with_call_date`, dropping calls with a null or unparseable ``start_time``."""
    if "start_time" in _text_columns(calls):
        # Filters are not pushed below a generator, so the string is parsed once instead of twice.
        calls = calls.withColumn(
            "start_time", expr(f"explode(array({instant('start_time')}))")
        )
    return with_call_date(calls.filter("start_time IS NOT NULL"))


def with_time_state(calls: DataFrame) -> DataFrame:
    """Apply `with_call_date`, then add ``duration_micros`` and a ``time_state`` validity label."""
    return with_call_date(calls).selectExpr(
        "*",
        f"{micros_between('start_time', 'end_time')} AS duration_micros",
        """CASE
            WHEN start_time IS NULL THEN 'bad_start'
            WHEN end_time IS NULL THEN 'bad_end'
            WHEN end_time < start_time THEN 'reversed'
            ELSE 'ok'
        END AS time_state""",
    )
