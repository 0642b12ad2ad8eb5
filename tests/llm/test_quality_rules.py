"""Test ledger metrics against a pure-Python reference and policies against hand-computed results."""

import random
import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    WORD,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tracecost.llm import queries
from tracecost.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    Policy,
    Rule,
    ablate_rules,
    apply_policy,
    build_ledger,
    compare_policies,
    add_measurements,
    evaluate_rules,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def base_figures(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_distinct_words(count: int) -> list[str]:
    return [f"word{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(count)]


def test_measurements_match_reference(spark):
    fuzz_texts = [
        "".join(random.Random(n).choices("aA#é  \n\r", k=n)) for n in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "a a a",
        "a a a a",
        generate_text(0, 200_000),
    ]
    assert collect_by_doc_id(
        add_measurements(documents(spark, texts)), *BASE_METRICS
    ) == list(map(base_figures, texts))


def test_sample_ledger_matches_reference(spark, sample_dir, sample_texts):
    actual = collect_by_doc_id(
        queries.quality_ledger(spark, sample_dir), *BASE_METRICS, "base_failed", "kept"
    )
    for (*metrics, base_failed, kept), text in zip(actual, sample_texts, strict=True):
        assert tuple(metrics) == base_figures(text)
        assert base_failed == (metrics[0] < 50 or 2 * metrics[4] > metrics[0])
        assert not (base_failed and kept)


def test_plan_has_no_python_udf_or_shuffle_and_splits_text_once(
    spark, sample_dir, capsys
):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    apply_policy(build_ledger(docs_df)).filter("kept").explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("split(") == 1


def test_each_rule_sets_its_bit_and_thresholds_are_inclusive(spark):
    words = make_distinct_words(100)
    cases = {
        " ".join(words[:50]): 0,
        " ".join(words[:49]): 1,
        " ".join(words[:75] + words[:25]): 0,
        " ".join(words[:74] + words[:26]): 2,
        " ".join(words) + "#" * 10: 0,
        " ".join(words) + "#" * 11: 4,
        " ".join(words) + ("\n" + "x" * 150) * 4: 8,
        " ".join(words).upper(): 16,
        " ".join(word * 3 for word in words): 32,
        " ".join(map(str, range(100, 200))): 64,
        "...\n".join(words): 128,
        " ".join(words) + "�" * 7: 256,
    }
    ledger_df = apply_policy(build_ledger(documents(spark, cases)))
    assert collect_by_doc_id(ledger_df, "failure_bits", "kept") == [
        (bits, bits == 0) for bits in cases.values()
    ]


@pytest.fixture
def ledger(spark):
    rows = [(0, 100), (0, 100), (1, 10), (3, 20), (4, 70), (4, 80), (7, 5), (16, 60)]
    df = spark.createDataFrame(rows, "failure_bits long, n_words long")
    return df.selectExpr("*", f"{CURRENT_POLICY.mask}L AS evaluated_bits")


def test_ablation_and_policy_comparison_use_stored_bitmasks(ledger):
    assert collect_sorted_rows(ablate_rules(ledger, Policy(3, RULES[:3]))) == [
        ("repeated_phrases", 3, 2, 0, 0, 1, 5),
        ("symbols", 3, 3, 2, 150, 0, 3),
        ("too_few_words", 3, 3, 1, 10, 0, 6),
    ]
    changes = collect_sorted_rows(compare_policies(ledger, BASE_POLICY, CURRENT_POLICY))
    assert changes == [
        (False, False, 3, 35),
        (True, False, 3, 210),
        (True, True, 2, 200),
    ]


def test_new_rule_must_be_evaluated_before_use_in_policy(ledger):
    max_words_rule = Rule(20, "too_many_words", "n_words > 90")
    with pytest.raises(PySparkException, match="lacks rules of policy 3"):
        apply_policy(ledger, Policy(3, (max_words_rule,))).collect()
    result_df = apply_policy(
        evaluate_rules(ledger, [max_words_rule]), Policy(3, (max_words_rule,))
    )
    assert (
        collect_sorted_rows(result_df.filter("NOT kept"), "n_words", "policy_version")
        == [(100, 3)] * 2
    )
    with pytest.raises(ValueError, match="bit of its own"):
        evaluate_rules(ledger, [max_words_rule, max_words_rule])
