"""Test index searches against a brute-force scan of every document for every n-gram."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    lower_ascii,
    generate_text,
)
from tracecost.llm import queries
from tracecost.llm.decontamination import (
    summarize_contamination,
    drop_contaminated,
    find_matches,
    read_index,
    write_index,
)


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def build_window_index(items, window_size: int) -> dict[tuple, set[str]]:
    window_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            window_index[words[start : start + window_size]].add(str(item_id))
    return window_index


def reference_overlap(texts, items, window_size: int) -> list[tuple]:
    window_index = build_window_index(items, window_size)
    results = []
    lengths = set(map(len, window_index))
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := window_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append((len(words), len(matched_positions), sorted(matched_ids)))
    return results


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def random_text(seed, length: int) -> str:
    return " ".join(
        random.Random(seed).choices(["a", "B", "b,", "c_d", "É", "é", "9"], k=length)
    )


def test_exact_matches_equal_brute_force_across_segments_and_benchmark_blocks(
    spark, tmp_path
):
    items = [
        *((n, random_text(-n, n % 9 + 3)) for n in range(1, 25)),
        (30, None),
        (31, "?!"),
        (2, "same"),
    ]
    items += [(40, "the " * 7), (41, generate_text(1, 6))]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, n % 40) for n in range(300)),
        generate_text(0, 100_000) + " " + generate_text(1, 6),
    ]
    write_index(documents(spark, texts), str(tmp_path / "index"), segment_bytes=2_000)
    index = read_index(spark, str(tmp_path / "index"))
    matches = find_matches(
        index, make_benchmark_df(spark, items), window=5, block_bytes=400
    )
    actual = collect_by_doc_id(
        summarize_contamination(index, matches), "n_words", "n_hit", "item_ids"
    )
    assert index.count() > 10
    assert actual == reference_overlap(texts, items, 5)


@pytest.mark.parametrize("slop", [1, 3])
def test_proximity_matches_are_minimal_spans_containing_a_window(spark, tmp_path, slop):
    def has_subsequence(words: tuple, window: tuple) -> bool:
        remaining = iter(words)
        return all(word in remaining for word in window)

    items = [(n, random_text(-n, 5)) for n in range(1, 5)]
    texts = [random_text(n, n % 30) for n in range(90)]
    expected = {
        (doc_id, item_id, position)
        for doc_id, words in enumerate(map(words_of, texts))
        for window, item_ids in build_window_index(items, 4).items()
        for start in range(len(words))
        for end in range(start + 4, min(start + 4 + slop, len(words)) + 1)
        if has_subsequence(span := words[start:end], window)
        and not (
            has_subsequence(span[1:], window) or has_subsequence(span[:-1], window)
        )
        for item_id in item_ids
        for position in range(start, end)
    }
    index = write_index(
        documents(spark, texts), str(tmp_path / "index"), segment_bytes=1_000
    )
    matches = find_matches(index, make_benchmark_df(spark, items), window=4, slop=slop)
    spans = collect_sorted_rows(matches, "document.doc_id", "item_id", "start", "end")
    assert {
        (d, i, position) for d, i, start, end in spans for position in range(start, end)
    } == expected


def test_rows_with_duplicate_or_null_ids_are_matched_independently(
    spark, tmp_path, large_table_plans
):
    rows = [
        (1, "a leak"),
        (1, "fine"),
        (None, "leak"),
        (None, "fine"),
        *[(2, "LEAK!")] * 20,
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = write_index(docs, str(tmp_path / "index"))
    matches = find_matches(index, make_benchmark_df(spark, [(None, "leak")]))
    actual = collect_sorted_rows(
        summarize_contamination(index, matches), "doc_id", "n_hit", "size(item_ids)"
    )
    assert actual == [
        (None, 0, 0),
        (None, 1, 0),
        (1, 0, 0),
        (1, 1, 0),
        *[(2, 1, 0)] * 20,
    ]
    assert collect_sorted_rows(drop_contaminated(docs, matches)) == [
        (None, "fine"),
        (1, "fine"),
    ]


def test_benchmark_overlap_matches_reference_on_sample_data(
    spark, sample_dir, sample_texts
):
    items = zip(*pq.read_table(f"{sample_dir}/benchmark.parquet").to_pydict().values())
    overlap_df = queries.benchmark_overlap(spark, sample_dir)
    assert collect_by_doc_id(overlap_df, *overlap_df.columns[1:]) == [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, ids in reference_overlap(sample_texts, items, 10)
    ]
