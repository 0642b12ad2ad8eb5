"""Tests for reading and flattening nested sessions."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.made_up import NAN, session, make_sessions_df, span
from tracecost.functions import spans as fields
from tracecost.operators.pricing import price
from tracecost.operators.spans import (
    LIGHT_FIELDS,
    explode_spans,
    extract_calls,
    flatten_spans,
)
from tracecost.sources.files import read_sessions, read_shards
from tracecost.sources.frames import create_broadcastable_df


def test_explode_spans_drops_nulls_and_preserves_span_index(spark):
    rows = [
        session("two", [span("a"), None, span("b")]),
        session("blank span", [{}]),
        session("null list", None),
        session("empty list", []),
        session("null span", [None]),
    ]
    exploded_df = explode_spans(make_sessions_df(spark, rows))
    expected = [("blank span", 0, None), ("two", 0, "a"), ("two", 2, "b")]
    assert (
        collect_sorted_rows(exploded_df, "session_id", "span_index", "span.span_id")
        == expected
    )


def test_extract_calls_keeps_span_and_session_fields_and_drops_payloads(spark):
    calls_df = extract_calls(
        make_sessions_df(spark, [session("s1", [span("a", "large", (42, 17))])])
    )
    assert collect_sorted_rows(calls_df, "task_id", "call_id", "attempt_id") == [
        ("s1", "a", "a_attempt_1")
    ]
    columns = ("model", "input_tokens", "output_tokens", "harness")
    assert collect_sorted_rows(calls_df, *columns) == [("large", 42, 17, "shaky")]
    assert len(calls_df.columns) == 22
    assert {dtype for _, dtype in calls_df.dtypes} <= {
        "string",
        "int",
        "bigint",
        "double",
        "boolean",
    }


@pytest.mark.parametrize(
    ("column", "overrides", "expected"),
    [
        ("model", None, ["answered", "answered", "asked"]),
        ("model", fields.REQUEST_MODEL_OVERRIDES, [None, "", "asked"]),
        ("input_message_length", None, [0, 0, 2]),
        ("input_message_length", fields.NULLABLE_LENGTH_OVERRIDES, [None, 0, 2]),
        ("has_tool_definitions", None, [False, False, True]),
        (
            "has_tool_definitions",
            fields.EMPTY_TOOL_DEFINITIONS_OVERRIDES,
            [False, True, True],
        ),
    ],
)
def test_flatten_spans_handles_null_empty_and_populated_values(
    spark, column, overrides, expected
):
    def make_span(model, messages, tools):
        payloads = {"gen_ai.input.messages": messages, "gen_ai.tool.definitions": tools}
        return span(
            "a", model, attributes={"gen_ai.response.model": "answered", **payloads}
        )

    input_spans = [
        make_span(None, None, None),
        make_span("", "", ""),
        make_span("asked", "é😀", "[]"),
    ]
    calls_df = flatten_spans(
        make_sessions_df(spark, [session("s1", input_spans)]), overrides=overrides
    )
    assert [
        value for _, value in collect_sorted_rows(calls_df, "span_index", column)
    ] == expected


def test_fields_missing_from_schema_are_treated_as_null(spark):
    schema = "session_id string, spans array<struct<span_id: string>>"
    sparse_df = create_broadcastable_df(
        spark, [{"session_id": "s1", "spans": [None, {"span_id": "a"}]}], schema
    )
    columns = ("span_index", "call_id", "model", "status_code", "input_message_length")
    assert collect_sorted_rows(flatten_spans(sparse_df), *columns) == [
        (1, "a", None, None, 0)
    ]


def write_raw_sessions(path, attributes):
    rows = [
        {
            "session_id": path.stem,
            "spans": [None, {"span_id": "a", "attributes": attributes}],
        }
    ]
    pq.write_table(pa.Table.from_pylist(rows), path)


@pytest.mark.parametrize("names", [("0000", "0001"), ("0001", "0000")])
def test_reads_files_with_different_span_schemas(spark, tmp_path, names):
    model_shard, provider_shard = names
    write_raw_sessions(
        tmp_path / f"{model_shard}.parquet", {"gen_ai.request.model": "small"}
    )
    write_raw_sessions(
        tmp_path / f"{provider_shard}.parquet", {"gen_ai.provider.name": "north"}
    )
    expected = sorted([(model_shard, None), (provider_shard, "north")])

    merged_schema_df = flatten_spans(read_shards(spark, str(tmp_path)))
    assert collect_sorted_rows(merged_schema_df, "shard", "provider") == expected
    explicit_schema_df = flatten_spans(
        read_sessions(spark, str(tmp_path), ["provider"]), ["provider"]
    )
    assert collect_sorted_rows(explicit_schema_df, "task_id", "provider") == expected


def test_token_counts_preserve_source_data_type(spark, tmp_path, card):
    usage = {"gen_ai.usage.input_tokens": 2000.0, "gen_ai.usage.output_tokens": NAN}
    write_raw_sessions(
        tmp_path / "0000.parquet", {"gen_ai.request.model": "small", **usage}
    )
    calls_df = flatten_spans(
        read_shards(spark, str(tmp_path), call_fields=LIGHT_FIELDS)
    )
    assert collect_sorted_rows(price(calls_df, card), "execution_cost_usd") == [
        (0.002,)
    ]


def test_read_shards_unions_multiple_paths(spark, tmp_path):
    paths = [tmp_path / f"{name}.parquet" for name in ("a", "b", "c")]
    for path in paths:
        write_raw_sessions(path, {"gen_ai.request.model": "small"})
    assert collect_sorted_rows(read_shards(spark, *map(str, paths[:2])), "shard") == [
        ("a",),
        ("b",),
    ]
