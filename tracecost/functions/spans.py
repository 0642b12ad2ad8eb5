"""Mappings from nested span fields to flattened call columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

FieldPath = tuple[str, ...]

REAL_ATTEMPT_SUFFIX = "_attempt_1"
RETRY_ATTEMPT_SUFFIX = "_attempt_0"


class CallField:
    """A flattened column, defined by span field paths and a SQL template with a ``{}`` for each."""

    def __init__(self, *paths: FieldPath, template: str = "{}") -> None:
        self.paths = paths
        self.template = template

    def of(self, span: str) -> str:
        """Return SQL for this column, given the name of a span column or lambda variable."""
        field_refs = (
            span + "".join(f".`{name}`" for name in path) for path in self.paths
        )
        return self.template.format(*field_refs)


_REQUEST_MODEL = ("attributes", "gen_ai.request.model")
_RESPONSE_MODEL = ("attributes", "gen_ai.response.model")
_INPUT_MESSAGES = ("attributes", "gen_ai.input.messages")
_OUTPUT_MESSAGES = ("attributes", "gen_ai.output.messages")
_TOOL_DEFINITIONS = ("attributes", "gen_ai.tool.definitions")

CALL_FIELDS = {
    "call_id": CallField(("span_id",)),
    "attempt_id": CallField(
        ("span_id",), template=f"concat({{}}, '{REAL_ATTEMPT_SUFFIX}')"
    ),
    "parent_span_id": CallField(("parent_span_id",)),
    "trace_id": CallField(("trace_id",)),
    "span_name": CallField(("name",)),
    "start_time": CallField(("start_time",)),
    "end_time": CallField(("end_time",)),
    "status_code": CallField(("status", "code")),
    "status_message": CallField(("status", "message")),
    "model": CallField(
        _REQUEST_MODEL, _RESPONSE_MODEL, template="IF({0} <> '', {0}, {1})"
    ),
    "model_request": CallField(_REQUEST_MODEL),
    "model_response": CallField(_RESPONSE_MODEL),
    "provider": CallField(("attributes", "gen_ai.provider.name")),
    "input_tokens": CallField(("attributes", "gen_ai.usage.input_tokens")),
    "output_tokens": CallField(("attributes", "gen_ai.usage.output_tokens")),
    "output_token_limit": CallField(("attributes", "gen_ai.request.max_tokens")),
    "finish_reasons": CallField(("attributes", "gen_ai.response.finish_reasons")),
    "output_messages": CallField(_OUTPUT_MESSAGES),
    "input_message_length": CallField(
        _INPUT_MESSAGES, template="coalesce(length({}), 0L)"
    ),
    "output_message_length": CallField(
        _OUTPUT_MESSAGES, template="coalesce(length({}), 0L)"
    ),
    "has_tool_definitions": CallField(
        _TOOL_DEFINITIONS, template="coalesce({} <> '', false)"
    ),
}

# Alternative missing-value handling, to pass to `flatten_spans` as overrides.
REQUEST_MODEL_OVERRIDES = {"model": CALL_FIELDS["model_request"]}
NULLABLE_LENGTH_OVERRIDES = {
    "input_message_length": CallField(_INPUT_MESSAGES, template="BIGINT(length({}))"),
    "output_message_length": CallField(_OUTPUT_MESSAGES, template="BIGINT(length({}))"),
}
EMPTY_TOOL_DEFINITIONS_OVERRIDES = {
    "has_tool_definitions": CallField(_TOOL_DEFINITIONS, template="{} IS NOT NULL"),
}


def span_field_sql(name: str, span: str = "span") -> str:
    """Return SQL that derives the flattened column ``name`` from a span."""
    return CALL_FIELDS[name].of(span)


def source_paths(names: Iterable[str]) -> set[FieldPath]:
    """Return the span field paths required to derive the given flattened columns."""
    return {path for name in names for path in CALL_FIELDS[name].paths}


def span_count() -> Column:
    """Return the size of a session's span array, including null elements; 0 for a null array."""
    # Using one leaf field lets nested schema pruning skip the payloads that size(spans) would read.
    return F.expr("coalesce(array_size(spans.span_id), 0L)")


def sum_over_spans(expr: str) -> Column:
    """Sum an integer expression of ``span`` over a session's spans, treating nulls as 0."""
    total = f"aggregate(spans, 0L, (total, span) -> total + coalesce({expr}, 0))"
    return F.expr(f"coalesce({total}, 0)")


def message_chars() -> Column:
    """Return the total character count of a session's input and output messages."""
    lengths = [
        span_field_sql("input_message_length"),
        span_field_sql("output_message_length"),
    ]
    return sum_over_spans(" + ".join(lengths))
