"""Test sliced windows, skew joins and subtree aggregation against reference implementations."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_sorted_rows
from tracecost.operators import slices as slicing
from tracecost.operators.forest import NO_PARENT, aggregate_subtrees
from tracecost.operators.lookups import (
    MAX_BROADCAST_KEYS_SETTING,
    skew_join,
    semi_join_on_key,
)
from tracecost.operators.running import (
    preceding_max,
    running_row_number,
    previous_value,
    running_sum,
    with_running_aggregates,
)
from tracecost.operators.slices import MIN_SLICE_ROWS_SETTING, SLICE, Slices
from tracecost.sources.frames import create_broadcastable_df

ORDER_BY = ["moment IS NULL", "moment", "id"]


@pytest.fixture
def slice_rows(spark):
    yield lambda min_rows: spark.conf.set(MIN_SLICE_ROWS_SETTING, min_rows)
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


def brute_force(records):
    def sort_key(row):
        return repr(row["key"]), row["moment"] is None, row["moment"] or 0, row["id"]

    deduplicated = sorted({row["id"]: row for row in records}.values(), key=sort_key)
    for _, rows in groupby(deduplicated, key=lambda row: row["key"]):
        preceding = []
        for row in rows:
            non_null = [value for value in preceding if value is not None]
            total = sum(non_null) + (row["value"] or 0)
            yield row["id"], len(preceding) + 1, total, max(non_null, default=None), [
                None,
                *preceding,
            ][-1]
            preceding.append(row["value"])


@pytest.mark.parametrize(("least", "copies"), [(1, 2), (7, 2), (40, 300), (10**6, 2)])
def test_running_aggregates_are_independent_of_slice_size(
    spark, slice_rows, least, copies
):
    rng = random.Random(least)
    records = [
        {
            "id": n,
            "key": rng.choice(["hot", "hot", None, f"k{n % 40}"]),
            "moment": rng.choice([None, 5, 5, rng.randrange(30)]),
            "value": rng.choice([None, rng.randrange(-50, 50)]),
        }
        for n in range(600)
    ]
    records += records[:20] + records[:1] * copies
    slice_rows(least)
    aggregates = {
        "place": running_row_number(),
        "total": running_sum("coalesce(value, 0)"),
        "greatest": preceding_max("value"),
        "previous": previous_value("value"),
    }
    df = create_broadcastable_df(
        spark, records, "id int, key string, moment int, value int"
    )
    result_df = with_running_aggregates(
        df, Slices.plan(df, ["key"], ORDER_BY), aggregates, drop_copies=True
    )
    assert result_df.columns == [*df.columns, *aggregates]
    assert collect_sorted_rows(result_df, "id", *aggregates) == sorted(
        brute_force(records)
    )


def make_skewed_df(spark, time_expr="id"):
    key_expr = "IF(id % 3 = 0, -1, id DIV 12) AS key"
    return spark.range(300_000).selectExpr("id", key_expr, f"{time_expr} AS moment")


@pytest.mark.parametrize("moment", ["id", "0", "INT(NULL)"])
def test_hot_key_is_split_evenly_regardless_of_timestamp_ties(
    spark, slice_rows, moment
):
    slice_rows(2_000)
    df = make_skewed_df(spark, moment)
    slices = Slices.plan(df, ["key"], ORDER_BY)
    slice_sizes_df = slices.assign(df).groupBy("key", SLICE).count()
    assert collect_sorted_rows(slices.cut_points, "key") == [(-1,)]
    assert not slices.has_hot_ties
    assert collect_sorted_rows(slice_sizes_df, "max(count)")[0][0] < 6_000


def test_no_slicing_without_hot_keys(spark, slice_rows):
    slice_rows(2_000)
    assert not Slices.plan(
        make_skewed_df(spark).filter("key >= 0"), ["key"], ORDER_BY
    ).are_needed


def test_detects_heavily_duplicated_sort_keys(spark, slice_rows):
    slice_rows(2_000)
    assert Slices.plan(make_skewed_df(spark, "0"), ["key"], ["moment"]).has_hot_ties


def test_slice_size_scales_with_input_to_bound_slice_count(
    spark, slice_rows, monkeypatch
):
    slice_rows(100)
    monkeypatch.setattr(slicing, "MAX_SLICES", 60)
    assert 10 < Slices.plan(make_skewed_df(spark), ["key"], ORDER_BY).most_cuts < 30


@pytest.mark.parametrize("how", ["left", "semi", "anti"])
def test_skew_join_matches_regular_join(spark, slice_rows, how):
    slice_rows(20)
    df = spark.range(900).selectExpr("array(0, 1, NULL, id)[INT(id % 4)] AS key", "id")
    lookup_df = spark.range(0, 900, 3).selectExpr("id AS key", "-id AS value")
    joined_df = skew_join(df, lookup_df, Slices.plan(df, ["key"], ["id"]), how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize("most_keys", [0, 1_000], ids=["shuffled", "broadcast"])
def test_semi_join_on_key_matches_regular_join_with_and_without_broadcast(
    spark, most_keys
):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, 20)
    session.conf.set(MAX_BROADCAST_KEYS_SETTING, most_keys)
    left_df = session.range(900).selectExpr("IF(id % 3 = 0, 0, id DIV 5) AS key", "id")
    right_df = left_df.filter("id % 30 < 2")
    matched_df = semi_join_on_key(left_df, right_df, "key", spread_by="id")
    assert_same_rows(matched_df, left_df.join(right_df, "key", "semi"))


def parent_links(size: int):
    return st.lists(st.integers(NO_PARENT, size - 1), min_size=size, max_size=size)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.integers(1, 17).flatmap(parent_links))
def test_aggregate_subtrees_matches_naive_traversal(parents):
    expected_depths = []
    expected_totals = [0] * len(parents)
    for node in range(len(parents)):
        visited, current = set(), node
        while current != NO_PARENT and current not in visited:
            visited.add(current)
            expected_totals[current] += 2**node
            current = parents[current]
        expected_depths.append(len(visited) - 1)
    depths, totals = aggregate_subtrees(
        np.array(parents), 2 ** np.arange(len(parents)), len(parents)
    )
    assert (depths.tolist(), totals.tolist()) == (expected_depths, expected_totals)


def test_aggregate_subtrees_scales_to_million_span_chain():
    size = 10**6
    depths, totals = aggregate_subtrees(np.arange(size) - 1, np.ones(size), size)
    assert np.array_equal(depths, np.arange(size))
    assert np.array_equal(totals, size - depths)
