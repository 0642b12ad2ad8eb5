"""Test the vectorised helpers, joins and graph algorithms against pure Python references."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.compare import collect_sorted_rows
from tests.llm.made_up import lower_ascii
from tracecost.llm import alignment
from tracecost.llm.arrays import pack, unpack
from tracecost.llm.blocks import rebatch_by_size
from tracecost.llm.components import connected_components
from tracecost.llm.joins import lookup_join
from tracecost.llm.words import (
    NOT_PUNCTUATION,
    NOT_SPACE,
    count_prior_occurrences,
    split_words,
)
from tracecost.operators.slices import MIN_SLICE_ROWS_SETTING
from tracecost.sources.storage import materialize

TEXTS = st.lists(st.text("aAbé語 \n.\x00", max_size=40), min_size=1, max_size=6)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1)
        | st.integers(2**32 - 2, 2**32)
        | st.integers(0, 9)
    )
)
def test_packing_round_trips(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values


@no_deadline
@given(TEXTS, st.sampled_from([NOT_SPACE, NOT_PUNCTUATION]))
def test_word_splitting_hashing_and_occurrence_counts(texts, byte_class):
    words_by_text = [re.findall(f"{byte_class}+", lower_ascii(text)) for text in texts]
    expected = [word.encode() for words in words_by_text for word in words]
    actual = split_words(pa.array(["skipped", *texts])[1:], byte_class)
    assert actual.strings().to_pylist() == expected
    assert np.diff(actual.bounds).tolist() == list(map(len, words_by_text))
    hashes = actual.hashes()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))
    prior_counts = [
        words[:i].count(word) for words in words_by_text for i, word in enumerate(words)
    ]
    assert count_prior_occurrences(hashes, actual.bounds).tolist() == prior_counts


def test_rebatching_preserves_order_and_respects_byte_budget():
    texts = ["x" * size for size in (10, 10, 10, 5_000, 0, 400, 400, 400)]
    batches = [
        pa.record_batch({"text": part}) for part in (texts[:1], texts[1:6], texts[6:])
    ]
    blocks = [block["text"].to_pylist() for block in rebatch_by_size(batches, 1_000)]
    assert sum(blocks, []) == texts
    assert list(map(len, blocks)) == [3, 1, 2, 2]


def edit_distance(left, right) -> int:
    costs = list(range(len(right) + 1))
    for row, left_symbol in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_symbol in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_symbol != right_symbol),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("stripe", [1, 4, 256])
def test_banded_alignment_matches_exact_edit_distance(monkeypatch, stripe):
    monkeypatch.setattr(alignment, "_STRIPE", stripe)
    rng = random.Random(stripe)
    for _ in range(400):
        alphabet = range(rng.choice([2, 5, 1000]))
        left = rng.choices(alphabet, k=rng.randrange(60))
        right = left[rng.randrange(8) :] + left[: rng.randrange(8)]
        for _ in range(rng.randrange(8)):
            pos = rng.randrange(len(right) + 1)
            right[pos : pos + rng.randrange(3)] = rng.choices(
                alphabet, k=rng.randrange(3)
            )
        distance = edit_distance(left, right)
        assert alignment.within_edit_distance(left, right, distance)
        assert not alignment.within_edit_distance(left, right, distance - 1)


@pytest.mark.parametrize("links_per_task", [7, 1_000])
def test_connected_components_handles_long_chain_star_and_duplicate_edges(
    spark, links_per_task
):
    chain = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((9, n) for n in range(1, 9)),
        (50, 51),
        (51, 50),
        (60, 60),
    ]
    edges_df = spark.createDataFrame(
        random.Random(1).sample(edges, len(edges)), "a long, b long"
    )
    components_df = connected_components(edges_df, links_per_task)
    expected = [
        *((n, 1) for n in range(2, 10)),
        (51, 50),
        *((n, 100) for n in range(101, 140)),
    ]
    assert collect_sorted_rows(components_df) == expected


def test_lookup_join_splits_hot_key_across_partitions_and_preserves_rows(
    spark, large_table_plans
):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "100")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(0, 3_000, 1, 12).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = materialize(
        session.range(0, 3_000, 2).selectExpr("id AS key", "-id AS value"), "test"
    )
    joined_rows = collect_sorted_rows(
        lookup_join(skewed_df, lookup_df, "key", "left").withColumn(
            "task", spark_partition_id()
        )
    )
    keys = sorted(n if n % 3 else 0 for n in range(3_000))
    assert [row[:2] for row in joined_rows] == [
        (key, None if key % 2 else -key) for key in keys
    ]
    assert (
        max(
            Counter(
                partition_id for key, _, partition_id in joined_rows if key == 0
            ).values()
        )
        < 500
    )
