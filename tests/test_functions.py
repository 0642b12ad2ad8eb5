"""Test timestamp, cost, hash-based sampling and JSON parsing functions against plain Python."""

import json
import random
import re
import struct
import zlib
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tests.compare import collect_sorted_rows
from tests.made_up import NAN, RESPONSES, INVALID_TIMESTAMPS
from tracecost.functions.draws import Crc32Draws, XxHashDraws
from tracecost.functions.messages import tool_names
from tracecost.functions.money import rounded_ratio, token_cost, usd_sum
from tracecost.functions.times import instant, format_iso_timestamp, utc_date
from tracecost.sources.frames import create_broadcastable_df


def evaluate(spark, column, values, data_type="string") -> list:
    df = create_broadcastable_df(
        spark, [{"value": value} for value in values], f"value {data_type}"
    )
    return df.select(column).toArrow().column(0).to_pylist()


def reference_parse_timestamp(text):
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)"
    )
    if text is None or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        return datetime.fromisoformat(text).astimezone(timezone.utc)
    except ValueError:
        return None


def test_timestamp_parsing_matches_python_for_single_character_edits(spark):
    # Synthetic timestamps, with one character replaced, deleted or inserted at every position.
    valid_timestamps = (
        "2026-03-08T01:02:03Z",
        "2026-11-01T11:12:13.5+05:30",
        "2024-02-29T23:59:59.123456-08:00",
    )
    inputs = [*valid_timestamps, *INVALID_TIMESTAMPS] + [
        text[:position] + character + text[position + delete_count :]
        for text in valid_timestamps
        for position in range(len(text) + 1)
        for character in ("", *"0129 -+:.TZz\n٣")
        for delete_count in (0, 1)
    ]
    parsed = dict(zip(inputs, evaluate(spark, expr(instant("value")), inputs)))
    assert {
        text: value
        for text, value in parsed.items()
        if value != reference_parse_timestamp(text)
    } == {}


def test_dates_and_formatted_timestamps_use_utc_regardless_of_session_time_zone(spark):
    # The last two fall in the DST overlap and gap of the test session's time zone.
    inputs = [
        "2026-03-02T01:00:00+05:30",
        "1969-12-31T23:59:59.5Z",
        "2026-04-05T03:00:00Z",
        "2026-09-27T03:00:00Z",
    ]
    dates = evaluate(spark, expr(utc_date(instant("value"))), inputs)
    assert dates == [
        date(2026, 3, 1),
        date(1969, 12, 31),
        date(2026, 4, 5),
        date(2026, 9, 27),
    ]
    formatted = evaluate(spark, format_iso_timestamp(instant("value")), [*inputs, None])
    expected = [
        reference_parse_timestamp(text).isoformat(timespec="microseconds")
        for text in inputs
    ]
    assert formatted == [*expected, None]


@pytest.mark.parametrize(
    ("tokens", "fill_missing", "cost"),
    [
        ((1_000_000.0, 0.0), True, 5.0),
        ((1000.0, 17.0), True, 0.005425),
        ((1000.0, None), True, 0.005),
        ((1000.0, NAN), True, 0.005),
        ((1000.0, NAN), False, None),
    ],
)
def test_token_cost(spark, tokens, fill_missing, cost):
    row = dict(zip(("input_tokens", "output_tokens"), tokens))
    calls = create_broadcastable_df(
        spark, [row], "input_tokens double, output_tokens double"
    )
    assert (
        calls.select(token_cost("5.0", "25.0", fill_missing=fill_missing)).first()[0]
        == cost
    )


def test_usd_sum_is_exact_across_partitionings_and_beyond_bigint_picodollar_range(
    spark,
):
    rng = random.Random(0)
    costs = [
        Decimal(rng.randrange(-(10**12), 10**13)).scaleb(-10) for _ in range(30_000)
    ]
    df = create_broadcastable_df(
        spark, [{"cost": float(cost)} for cost in costs], "cost double"
    )
    assert sum(costs) * 10**12 > 2**63
    for num_partitions in (1, 7):
        assert df.repartition(num_partitions).agg(usd_sum("cost")).first()[0] == sum(
            costs
        )


def test_rounded_ratio_rounds_exact_value_half_up(spark):
    totals = [Decimal("1.000001"), Decimal("1.000000999999"), Decimal("-1.000001")]
    ratios = evaluate(spark, rounded_ratio("value", "2L"), totals, "decimal(28, 12)")
    assert ratios == [Decimal("0.500001"), Decimal("0.5"), Decimal("-0.500001")]
    assert evaluate(
        spark, rounded_ratio("value", "0L"), totals[:1], "decimal(28, 12)"
    ) == [None]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.text(max_size=80), min_size=20, max_size=50), st.integers(0, 2**30))
def test_uniform_draws_match_reference_hash_implementations(spark, keys, seed):
    def xxhash_uniform(key):
        key_hash = xxhash.xxh64_intdigest(key.encode(), 42)
        digest = xxhash.xxh64_digest(struct.pack("<i", seed), key_hash)
        return int.from_bytes(digest, "big", signed=True) % 10**6 / 10**6

    expected_crc32 = [
        zlib.crc32(f"{seed}:buffer:{key}".encode()) / 2**32 for key in keys
    ]
    assert evaluate(spark, XxHashDraws(seed).uniform("value"), keys) == [
        xxhash_uniform(key) for key in keys
    ]
    assert (
        evaluate(spark, Crc32Draws(seed).uniform("value", "buffer"), keys)
        == expected_crc32
    )


@pytest.mark.parametrize(
    ("draws", "expected"),
    [
        (XxHashDraws(), (0.205842, 1_605_000, 8_876_000)),
        (Crc32Draws(), (0.164469, 1_143_938, 4_580_067)),
    ],
)
def test_draws_match_known_values_and_propagate_nulls(spark, draws, expected):
    actual = create_broadcastable_df(
        spark, [{"id": "c1"}, {"id": None}], "id string"
    ).select(
        draws.uniform("id").alias("selection"),
        draws.micros("id", "duration", (1, 5)).alias("duration"),
        draws.micros("id", "buffer", (1, 10)).alias("buffer"),
    )
    assert collect_sorted_rows(actual) == [
        (None, None, None),
        pytest.approx(expected, rel=2e-6),
    ]


def test_tool_names_extracts_only_string_names_of_tool_calls_in_valid_json(spark):
    expected = [[]] * 7 + [["", "search", "search", "édit"], ["Search"], ["twice"], []]
    assert evaluate(spark, tool_names("value"), RESPONSES) == expected


def test_tool_names_finds_tool_call_at_end_of_large_response(spark):
    # A synthetic response of a million characters.
    parts = [
        {"type": "text", "content": "x" * 10**6},
        {"type": "tool_call", "name": "last"},
    ]
    assert evaluate(spark, tool_names("value"), [json.dumps([{"parts": parts}])]) == [
        ["last"]
    ]


def test_tool_names_tolerates_duplicate_keys_and_malformed_parts_but_not_trailing_text(
    spark,
):
    # Synthetic responses, some of them intentionally malformed.
    tool_call = '{"type":"tool_call","name":"a","arguments":{"k":1,"k":2}}'
    quoted_call = json.dumps('{"type":"tool_call","name":"only text"}')
    cases = {
        f'[{{"parts":["hi",{tool_call}]}}]': ["a"],
        f'[7,null,{{"parts":3}},{{"parts":[{quoted_call},[{tool_call}],{tool_call},{tool_call}]}}]': [
            "a",
            "a",
        ],
        '[{"parts":[{"type":"tool_call","name":"{x { y\\\\","k":1,"k":2}]}]': [
            "{x { y\\"
        ],
        '[{"parts":[{"type":"tool_call","name":5,"k":1,"k":2}]}]': [],
        '[{"parts":[{"type":"tool_call","name":"a"}]}]] junk': [],
        f'[{{"parts":[{tool_call}]}}], "x"] junk': [],
        json.dumps(f'[{{"parts":[{tool_call}]}}]'): [],
    }
    assert evaluate(spark, tool_names("value"), list(cases)) == list(cases.values())


def test_token_cost_preserves_price_precision_beyond_six_decimals(spark):
    df = spark.sql(
        "SELECT 1e6 input_tokens, 0 output_tokens, 4e-7 input_price, 1e0 output_price"
    )
    assert df.select(token_cost()).first()[0] == pytest.approx(4e-7, rel=1e-12)
