"""Test near-duplicate clustering against brute-force pairwise alignment."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    WORD,
    collect_by_doc_id,
    documents,
    lower_ascii,
    generate_text,
)
from tests.llm.test_helpers import edit_distance
from tracecost.llm import near_duplicates
from tracecost.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    find_near_duplicates,
)


def apply_random_edits(text: str, seed, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"new{rng.random()}"] * rng.randrange(2)
    return " ".join(words)


def get_shingles(text: str | None) -> list[tuple]:
    words = WORD.findall(lower_ascii(text))
    return (
        [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]
        if words
        else []
    )


def brute_force_classes(texts) -> list[int]:
    shingles = [get_shingles(text) or [text or ""] for text in texts]
    counts, class_ids = list(map(Counter, shingles)), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        max_length = max(len(shingles[a]), len(shingles[b]))
        if (
            class_ids[a] == class_ids[b]
            or 5 * (counts[a] & counts[b]).total() < 4 * max_length
        ):
            continue
        if 5 * edit_distance(shingles[a], shingles[b]) <= max_length:
            low, high = sorted((class_ids[a], class_ids[b]))
            class_ids = [low if label == high else label for label in class_ids]
    return class_ids


@pytest.fixture(scope="module")
def corpus() -> list[str | None]:
    base_text = generate_text("crowd", 100)
    chain_words = generate_text("chain", 400).split()
    boilerplate = generate_text("legal", 70)
    texts = [
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(base_text, n, n % 9) for n in range(80)),
        *(" ".join(chain_words[10 * n : 10 * n + 100]) for n in range(25)),
        *(f"{boilerplate} {generate_text(n, 10 + n)}" for n in range(60)),
        *(
            apply_random_edits(f"{boilerplate} {generate_text(n, 10 + n)}", n, 2)
            for n in range(30, 60)
        ),
        *[generate_text("copy", 30)] * 100,
        *["Two words", "two\nWORDS", "two other"],
    ]
    return random.Random(0).sample(texts, len(texts))


def test_clusters_match_brute_force(spark, corpus):
    expected = brute_force_classes(corpus)
    actual = collect_by_doc_id(
        find_near_duplicates(documents(spark, corpus)), "class_id", "class_size", "kept"
    )
    assert actual == [
        (label, expected.count(label), label == n) for n, label in enumerate(expected)
    ]


def test_large_table_plans_produce_same_clusters(spark, corpus, large_table_plans):
    clusters_df = find_near_duplicates(
        documents(spark, corpus), OrderMinHash(crowd=1_000)
    )
    assert collect_by_doc_id(clusters_df, "class_id") == brute_force_classes(corpus)


def test_similarity_uses_word_order_inclusive_threshold_and_full_text(spark):
    first = generate_text(1, 200)
    second = generate_text(2, 200)
    long_text = generate_text(3, 60_000)
    words = [f"w{n}" for n in range(104)]
    texts = [
        *(f"{first} {second}", f"{second} {first}"),
        *(" ".join(words), " ".join(words[:84]), " ".join(words[21:])),
        *(
            long_text,
            apply_random_edits(long_text, 0, 300),
            f"{generate_text(3, 30_000)} {generate_text(4, 30_000)}",
        ),
    ]
    assert collect_by_doc_id(
        find_near_duplicates(documents(spark, texts)), "class_id"
    ) == [0, 1, 2, 2, 4, 5, 5, 7]


def test_signatures_distinguish_reordered_and_repeated_blocks():
    blocks = [generate_text(n, 100) for n in range(10)]
    text = " ".join(blocks)
    variants = [
        text,
        apply_random_edits(text, 0, 8),
        " ".join(blocks[::-1]),
        f"{text} {text} {text}",
    ]
    (sketches,) = OrderMinHash(signatures=300).sketch(pa.array(variants))
    original, *others = map(set, sketches.to_pylist())
    edited_overlap, reordered_overlap, repeated_overlap = (
        len(original & other) / 300 for other in others
    )
    assert edited_overlap > 0.75 and reordered_overlap < 0.1 and repeated_overlap < 0.1


def test_alignment_count_is_linear_for_large_clusters_and_boilerplate(
    spark, monkeypatch
):
    original_verified = near_duplicates._DuplicateSearch.verified
    pair_counts = []

    def count_pairs(search, pairs, candidates):
        pair_counts.append(pairs.distinct().count())
        return original_verified(search, pairs, candidates)

    monkeypatch.setattr(near_duplicates._DuplicateSearch, "verified", count_pairs)
    cluster_texts = [
        apply_random_edits(generate_text("crowd", 150), n, 3) for n in range(1_000)
    ]
    paired_texts = [
        apply_random_edits(
            f"{generate_text('legal', 90)} {generate_text(n // 2, 60)}", n, 1
        )
        for n in range(2_000)
    ]
    assert (
        find_near_duplicates(documents(spark, cluster_texts + paired_texts))
        .filter("kept")
        .count()
        == 1_001
    )
    assert sum(pair_counts) < 3 * len(cluster_texts + paired_texts)


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    rows = [
        (None, text),
        (7, apply_random_edits(text, 1, 1)),
        *[(5, text)] * 3,
        (5, other_text),
        *[(None, "x")] * 2,
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS kept"
    )
    deduplicated_df = drop_near_duplicates(docs, find_near_duplicates(docs))
    assert collect_sorted_rows(deduplicated_df) == [
        (None, "x", 1),
        *sorted([(5, text, 1), (5, other_text, 1)]),
    ]
