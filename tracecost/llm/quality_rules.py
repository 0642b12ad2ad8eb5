"""Rule-based quality filtering with failure bitmasks, using only built-in Spark functions.

Scanning the text is the expensive step, so it is done once: `build_ledger` produces a ledger table
with each document's measurements and a bitmask of the rules it fails. Applying policies, comparing
them and running ablations then require only the stored ledger.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tracecost.llm.blocks import add_fields, sanitize_text
from tracecost.llm.words import NOT_SPACE


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the measurements. Never reuse a bit, as stored ledgers depend on it."""

    bit: int
    name: str
    fails_when: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({rule.mask for rule in self.rules})

    def failures(self) -> Column:
        """Return the bitmask of this policy's rules that a ledger row fails.

        The expression raises an error if the row was written before one of these rules existed.
        """
        all_evaluated = col("evaluated_bits").bitwiseAND(self.mask) == self.mask
        message = f"the ledger lacks rules of policy {self.version}; run record_failures on it"
        failures = col("failure_bits").bitwiseAND(self.mask)
        return when(all_evaluated, failures).otherwise(raise_error(lit(message)))


RULES = (
    Rule(0, "too_few_words", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "100 * dup_line_chars > 30 * line_chars"),
    Rule(4, "shouting", "100 * n_capitals > 30 * word_chars"),
    Rule(5, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule(6, "mostly_digits", "100 * n_digits > 40 * word_chars"),
    Rule(7, "cut_off_lines", "n_cut_lines > 2 AND 100 * n_cut_lines > 30 * n_lines"),
    Rule(8, "broken_characters", "100 * n_broken > word_chars"),
)
BASE_POLICY = Policy(1, RULES[:2])
CURRENT_POLICY = Policy(2, RULES)

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_cut_lines",
    "line_chars",
    "dup_line_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_broken",
)
_WINDOW = 3


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark re-evaluates an expression for every element if a lambda references it directly.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def _filter_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values with a duplicate key. Sorting the values must make equal keys adjacent."""
    return _bind_once(
        sort_array(values),
        lambda sorted_values: F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
            | (key(value) == key(get(sorted_values, i + 1))),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram, in O(n log n) time.

    Sorting strings is slow, so n-grams are first sorted as integers that pack a hash and a
    position. Only n-grams with matching hashes are then compared word by word.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("phrase"), start.alias("start")
        )

    packed_ngrams = transform(
        sequence(lit(0), size(words) - _WINDOW),
        lambda start: shiftleft(F.hash(*ngram_at(start)).cast("long"), 31) + start,
    )
    candidates = transform(
        _filter_duplicates(packed_ngrams, lambda packed: shiftright(packed, 31)),
        unpack_ngram,
    )
    covered_positions = transform(
        _filter_duplicates(candidates, lambda candidate: candidate["phrase"]),
        lambda duplicate: array(
            *(duplicate["start"] + offset for offset in range(_WINDOW))
        ),
    )
    count = size(array_distinct(flatten(covered_positions)))
    return when(size(words) > _WINDOW, count).otherwise(0)


def _build_measurements(text: Column, words: Column, lines: Column) -> Column:
    def total_length(strings: Column) -> Column:
        return length(concat_ws("", strings))

    def count_chars(character_class: str) -> Column:
        return total_length(regexp_extract_all(text, lit(f"{character_class}+"), 0))

    measurements = {
        "n_words": size(words),
        "word_chars": total_length(words),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_cut_lines": size(
            F.filter(lines, lambda x: x.endswith("...") | x.endswith("…"))
        ),
        "line_chars": total_length(lines),
        "dup_line_chars": total_length(lines) - total_length(array_distinct(lines)),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_digits": count_chars("[0-9]"),
        "n_broken": count_chars(r"[\x00-\x08�]"),
    }
    return struct(
        *(measurements[name].cast("long").alias(name) for name in MEASUREMENTS)
    )


def add_measurements(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add the `MEASUREMENTS` columns, computed on the full text. All are 0 for null or empty text.

    Words are split on ASCII whitespace. Lines are split on ``\\n``, and blank lines are ignored.
    Characters are counted as code points.
    """

    def measure_text(text: Column) -> Column:
        words = regexp_extract_all(text, lit(f"{NOT_SPACE}+"), 0)
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
        return _bind_once(
            array(words, lines),
            lambda arrays: _build_measurements(text, arrays[0], arrays[1]),
        )

    return add_fields(
        docs, _bind_once(sanitize_text(text_col), measure_text), MEASUREMENTS
    )


def evaluate_rules(
    measurements_df: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``failure_bits`` and ``evaluated_bits``. Run this on a stored ledger to try new rules."""
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("every rule needs a bit of its own from 0 to 62")
    failures = [when(expr(rule.fails_when), rule.mask).otherwise(0) for rule in rules]
    return measurements_df.withColumns(
        {
            "failure_bits": functools.reduce(
                lambda a, b: a.bitwiseOR(b), failures
            ).cast("long"),
            "evaluated_bits": lit(sum(rule.mask for rule in rules)).cast("long"),
        }
    )


def build_ledger(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, text_col: str = "text"
) -> DataFrame:
    """Replace the text column with measurements and rule bitmasks, without a shuffle."""
    return evaluate_rules(
        add_measurements(docs, text_col=text_col).drop(text_col), rules
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept`` and ``policy_version``. A value exactly at a rule's threshold passes."""
    return ledger.withColumns(
        {"kept": policy.failures() == 0, "policy_version": lit(policy.version)}
    )


def ablate_rules(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY, by: Sequence[str] = ()
) -> DataFrame:
    """Measure the impact of each rule in a policy, overall or per group, in a single aggregation.

    ``only_failure`` and ``words_regained`` count the additional documents and words that would be
    kept without the rule. ``always_with`` is the bitmask of other rules that fail whenever this one
    does, any of which makes it redundant. ``ever_with`` is the bitmask of other rules that fail
    together with it at least once.
    """
    failures = policy.failures()

    def aggregate_rule_stats(rule: Rule) -> Column:
        is_only_failure = failures == rule.mask
        other_failures = when(
            failures.bitwiseAND(rule.mask) != 0, failures.bitwiseXOR(rule.mask)
        )
        return struct(
            lit(rule.name).alias("rule"),
            count_if(failures == 0).alias("kept"),
            F.count(other_failures).alias("failed"),
            count_if(is_only_failure).alias("only_failure"),
            coalesce(F.sum(when(is_only_failure, col("n_words"))), lit(0)).alias(
                "words_regained"
            ),
            bit_and(other_failures).alias("always_with"),
            bit_or(other_failures).alias("ever_with"),
        )

    rule_stats = ledger.groupBy(*by).agg(
        array(*map(aggregate_rule_stats, policy.rules)).alias("effects")
    )
    return rule_stats.select(*by, inline("effects"))


def compare_policies(ledger: DataFrame, before: Policy, after: Policy) -> DataFrame:
    """Count documents and words for each combination of the two policies' keep/drop decisions."""
    return ledger.groupBy(
        (before.failures() == 0).alias("kept_before"),
        (after.failures() == 0).alias("kept_after"),
    ).agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
