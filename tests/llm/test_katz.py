"""Test the sharded Katz backoff model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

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
from tracecost.llm import queries
from tracecost.llm.katz import (
    KatzModel,
    fit_katz_model,
    good_turing_discounts,
    score_texts,
)

END = None


def tokenize(text: str | None) -> list:
    return [*WORD.findall(lower_ascii(text)), END]


def fit_reference_scorer(train_texts, order: int):
    def extract_ngrams(text):
        padded = [END] * (order - 1) + tokenize(text)
        return [
            (tuple(padded[i - order + 1 : i]), padded[i])
            for i in range(order - 1, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    counts_of_counts = [Counter() for _ in range(order)]
    for context, word in (
        ngram for text in train_texts for ngram in extract_ngrams(text)
    ):
        for start in range(order):
            counts_by_context[context[start:]][word] += 1
    for context, counts in counts_by_context.items():
        counts_of_counts[len(context)].update(counts.values())
    discounts = [
        good_turing_discounts([histogram[count] for count in range(7)])
        for histogram in counts_of_counts
    ]

    @cache
    def distribution(context):
        counts = counts_by_context[context]
        discounted_counts = {
            word: n * discounts[len(context)][min(n, 6)] for word, n in counts.items()
        }
        total = counts.total() + (discounted_counts == dict(counts))
        seen_probs = {word: mass / total for word, mass in discounted_counts.items()}
        lower_order_mass = (
            math.fsum(probability(context[1:], word) for word in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - math.fsum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(context, word):
        seen_probs, backoff = distribution(context)
        return seen_probs.get(word) or backoff * (
            probability(context[1:], word) if context else 1
        )

    return lambda text: sum(
        math.log10(probability(*ngram)) for ngram in extract_ngrams(text)
    )


def test_discounts_match_hand_computed_values():
    # Here r* / r is 0.6, 0.75, 0.8, 0.75 and 0.8, and 6 * n6 / n1 is 0.216.
    expected = [(ratio - 0.216) / 0.784 for ratio in (0.6, 0.75, 0.8, 0.75, 0.8)]
    assert good_turing_discounts([0, 1000, 300, 150, 90, 54, 36]) == pytest.approx(
        [1, *expected, 1]
    )
    # n4 is so large that Good-Turing would inflate the count of n-grams seen three times.
    assert good_turing_discounts([0, 100, 25, 10, 20, 0, 0]) == pytest.approx(
        [1, 2 / 7, 3 / 7, 1, 1, 1, 1]
    )
    assert good_turing_discounts([0, 5, 0, 0, 0, 0, 0])[:3] == [1, 0.5, 0.75]


@pytest.mark.parametrize(
    ("order", "sizes"),
    [
        (2, {"shard_tokens": 2_000, "frequent_words": 0}),
        (3, {"shard_tokens": 1_000, "frequent_words": 20}),
        (4, {}),
    ],
    ids=["no word is frequent", "hot words and hot shards", "one shard"],
)
def test_scores_match_reference_regardless_of_sharding(spark, tmp_path, order, sizes):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 60) for n in range(80)),
        *["the " * 100] * 30,
    ]
    texts = [
        *train_texts,
        *(generate_text(-n, 60) for n in range(1, 20)),
        "never seen",
        generate_text("long", 50_000),
    ]
    fit_katz_model(documents(spark, train_texts), str(tmp_path), order=order, **sizes)
    scored_df = score_texts(
        documents(spark, texts), KatzModel.load(spark, str(tmp_path))
    )
    expected = list(map(fit_reference_scorer(train_texts, order), texts))
    assert collect_by_doc_id(scored_df, "score") == pytest.approx(expected, rel=1e-9)


def test_text_probabilities_sum_to_one(spark, tmp_path):
    # Enumerate texts over one known and one unknown word. Longer texts have negligible probability.
    model = fit_katz_model(
        documents(spark, [""] * 40 + ["a"] * 30 + ["a a"]), str(tmp_path)
    )
    texts = [" ".join("a?"[int(bit)] for bit in f"{n:b}"[1:]) for n in range(1, 2**11)]
    total = sum(
        10**score
        for score in collect_by_doc_id(
            score_texts(documents(spark, texts), model), "score"
        )
    )
    assert total == pytest.approx(1, abs=1e-9)


def test_duplicate_rows_and_ids_are_scored_independently(
    spark, tmp_path, large_table_plans
):
    train_texts = ["a b", "a c"]
    model = fit_katz_model(documents(spark, train_texts), str(tmp_path))
    rows = [(None, "a b"), (0, "a b"), (1, "b"), *[(1, "c a")] * 12]
    scored_df = score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), model
    )
    scorer = fit_reference_scorer(train_texts, 2)
    expected = [
        (n, text, len(text) // 2 + 2, pytest.approx(scorer(text))) for n, text in rows
    ]
    assert (
        collect_sorted_rows(scored_df, "doc_id", "text", "n_tokens", "score")
        == expected
    )


def test_scores_match_reference_on_sample_data(spark, sample_dir, sample_texts):
    held_out = [zlib.crc32(str(n).encode()) % 7 == 2 for n in range(len(sample_texts))]
    train_texts = [
        text for text, is_held_out in zip(sample_texts, held_out) if not is_held_out
    ]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    scorer = fit_reference_scorer(train_texts, 2)

    scores_df = queries.language_model_scores(spark, sample_dir)
    actual = collect_by_doc_id(scores_df, *scores_df.columns[1:])
    for row, text, is_held_out in zip(actual, sample_texts, held_out, strict=True):
        token_counts = [counts[token] for token in tokenize(text)]
        unigram_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        assert row[:4] == (
            is_held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        assert row[4:] == pytest.approx((unigram_score, scorer(text)), rel=1e-9)
    assert sum(row[5] - row[4] for row in actual if row[0]) > 0
