"""Schemas for trace files and settings tables, with helpers for schema pruning and merging."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tracecost.errors import Refused
from tracecost.functions.spans import FieldPath, source_paths

_TEXT = StringType()
_COUNT = LongType()
_NUMBER = DoubleType()
_FLAG = BooleanType()


def _build_struct(fields: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _get_field_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


# Attribute names follow the OpenTelemetry conventions; the dots are part of the names.
_SPAN_ATTRIBUTES = {
    "error.type": _TEXT,
    "gen_ai.conversation.id": _TEXT,
    "gen_ai.input.messages": _TEXT,
    "gen_ai.operation.name": _TEXT,
    "gen_ai.output.messages": _TEXT,
    "gen_ai.output.type": _TEXT,
    "gen_ai.provider.name": _TEXT,
    "gen_ai.request.max_tokens": _COUNT,
    "gen_ai.request.model": _TEXT,
    "gen_ai.request.stop_sequences": ArrayType(_TEXT),
    "gen_ai.request.temperature": _NUMBER,
    "gen_ai.response.finish_reasons": ArrayType(_TEXT),
    "gen_ai.response.id": _TEXT,
    "gen_ai.response.model": _TEXT,
    "gen_ai.system_instructions": _TEXT,
    "gen_ai.tool.definitions": _TEXT,
    "gen_ai.usage.input_tokens": _COUNT,
    "gen_ai.usage.output_tokens": _COUNT,
}
_RESOURCE_ATTRIBUTES = (
    "deployment.environment.name",
    "service.name",
    "service.namespace",
    "service.version",
    "telemetry.sdk.language",
    "telemetry.sdk.name",
    "telemetry.sdk.version",
)

SPAN_SCHEMA = _build_struct(
    {
        "span_id": _TEXT,
        "trace_id": _TEXT,
        "parent_span_id": _TEXT,
        "name": _TEXT,
        "kind": _TEXT,
        "start_time": _TEXT,
        "end_time": _TEXT,
        "status": _build_struct({"code": IntegerType(), "message": _TEXT}),
        "attributes": _build_struct(_SPAN_ATTRIBUTES),
        "resource_attributes": _build_struct(
            dict.fromkeys(_RESOURCE_ATTRIBUTES, _TEXT)
        ),
        "events": ArrayType(_build_struct({"name": _TEXT, "time": _TEXT})),
    }
)

# Raw session record written by a harness. The source file name is added as ``shard`` at load time.
SESSION_RECORD_SCHEMA = _build_struct(
    {
        "session_id": _TEXT,
        "schema_version": _TEXT,
        "config_path": _TEXT,
        "run_id": _TEXT,
        "harness": _TEXT,
        "benchmark": _TEXT,
        "benchmark_subset": _TEXT,
        "models": ArrayType(_TEXT),
        "score": _NUMBER,
        "success": _FLAG,
        "status": _TEXT,
        "steps": _COUNT,
        "action_count": _COUNT,
        "agent_cost": _NUMBER,
        "benchmark_cost": _NUMBER,
        "execution_time": _NUMBER,
        "total_tokens": _COUNT,
        "max_tokens": _COUNT,
        "spans": ArrayType(SPAN_SCHEMA),
        "collected_at": _TEXT,
    }
)
SESSIONS_SCHEMA = _build_struct(
    {**_get_field_types(SESSION_RECORD_SCHEMA), "shard": _TEXT}
)
ARRIVALS_SCHEMA = _build_struct(
    {
        "arrival_id": _COUNT,
        **_get_field_types(SESSIONS_SCHEMA),
        "arrived_at": TimestampType(),
    }
)

# Flat files written by pandas: timestamps are strings, and token counts are doubles that may be NaN.
CALLS_SCHEMA = _build_struct(
    {
        "call_id": _TEXT,
        "attempt_id": _TEXT,
        "task_id": _TEXT,
        "run_id": _TEXT,
        "trace_id": _TEXT,
        "span_name": _TEXT,
        "start_time": _TEXT,
        "end_time": _TEXT,
        "status_code": _COUNT,
        "status_message": _TEXT,
        "model": _TEXT,
        "input_tokens": _NUMBER,
        "output_tokens": _NUMBER,
        "provider": _TEXT,
        "input_message_length": _COUNT,
        "output_message_length": _COUNT,
        "has_tool_definitions": _FLAG,
        "harness": _TEXT,
        "benchmark": _TEXT,
        "success": _FLAG,
        "agent_cost": _NUMBER,
        "execution_time": _NUMBER,
        "shard": _TEXT,
    }
)
ATTEMPTS_SCHEMA = _build_struct(
    {**_get_field_types(CALLS_SCHEMA), "is_synthetic_retry": _FLAG, "error_type": _TEXT}
)

INPUT_PRICE_COL = "input_token_price_per_million"
OUTPUT_PRICE_COL = "output_token_price_per_million"
LONG_INPUT_PRICE_COL = "long_input_price_per_million"
LONG_OUTPUT_PRICE_COL = "long_output_price_per_million"

HARNESS_RATES_SCHEMA = _build_struct({"harness": _TEXT, "failure_rate": _NUMBER})
MODEL_RATES_SCHEMA = _build_struct({"model": _TEXT, "failure_rate": _NUMBER})
RATE_CARD_SCHEMA = _build_struct(
    {
        "model": _TEXT,
        "provider": _TEXT,
        INPUT_PRICE_COL: _NUMBER,
        OUTPUT_PRICE_COL: _NUMBER,
        LONG_INPUT_PRICE_COL: _NUMBER,
        LONG_OUTPUT_PRICE_COL: _NUMBER,
        "pricing_source_note": _TEXT,
    }
)
PRICE_CHANGES_SCHEMA = _build_struct(
    {
        "change_id": _COUNT,
        "model": _TEXT,
        "effective_from": TimestampType(),
        INPUT_PRICE_COL: _NUMBER,
        OUTPUT_PRICE_COL: _NUMBER,
    }
)


def with_span_type(schema: StructType, span_type: StructType) -> StructType:
    """Return the sessions schema with ``span_type`` as the element type of ``spans``."""
    return _build_struct({**_get_field_types(schema), "spans": ArrayType(span_type)})


def prune_span_schema(schema: StructType, call_fields: Iterable[str]) -> StructType:
    """Prune a sessions schema to the span fields needed for the given flat call columns.

    Once a query uses two span fields after an explode, Spark reads the entire struct, including
    megabyte-sized payloads. Reading with this schema limits the scan to the required leaf fields.
    Fields keep their type from ``schema``; missing fields use the type in `SPAN_SCHEMA`.
    """
    span_type = merge_schemas(
        schema["spans"].dataType.elementType, SPAN_SCHEMA, strict=False
    )
    return with_span_type(schema, _prune_struct(span_type, source_paths(call_fields)))


def _prune_struct(struct: StructType, paths: Collection[FieldPath]) -> StructType:
    selected_fields = {}
    for name, data_type in _get_field_types(struct).items():
        subpaths = [path[1:] for path in paths if path[0] == name]
        if subpaths:
            selected_fields[name] = (
                data_type if () in subpaths else _prune_struct(data_type, subpaths)
            )
    return _build_struct(selected_fields)


def merge_schemas(
    existing: DataType, incoming: DataType, *, strict: bool = True, name: str = ""
) -> DataType:
    """Recursively extend ``existing`` with the fields found only in ``incoming``.

    On a type conflict, raise `Refused` if ``strict`` is set; otherwise keep the existing type.
    """
    if isinstance(existing, StructType) and isinstance(incoming, StructType):
        fields = _get_field_types(existing)
        for field_name, incoming_type in _get_field_types(incoming).items():
            existing_type = fields.get(field_name, incoming_type)
            fields[field_name] = merge_schemas(
                existing_type, incoming_type, strict=strict, name=field_name
            )
        return _build_struct(fields)
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(
            merge_schemas(
                existing.elementType, incoming.elementType, strict=strict, name=name
            )
        )
    if strict and existing.simpleString() != incoming.simpleString():
        raise Refused(
            f"{name} changed from {existing.simpleString()} to {incoming.simpleString()}"
        )
    return existing
