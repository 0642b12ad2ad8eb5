"""Fit a Katz backoff language model on all n-grams of a corpus and score texts with it.

The model is not pruned. It is stored as a directory of Parquet tables:

``words``
    The count of every token.
``ngrams``
    Highest-order n-gram counts, packed and partitioned by shard. Lower-order counts are derived
    by summing them.
``contexts``
    Each context's total count and backoff weight, stored the same way. The weight normalizes the
    probabilities of all words following the context, plus one unknown word, to sum to exactly 1.
``summary``
    A single row with the model sizes and the Good-Turing discounts.

Scoring routes each token's n-gram to its shard, so a task loads one shard, never the whole model.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    xxhash64,
)

from tracecost.llm.arrays import (
    lengths_to_bounds,
    pack,
    concat_ranges,
    row_numbers,
    row_sums,
    run_bounds,
)
from tracecost.llm.blocks import add_fields, map_blocks, sanitize_text
from tracecost.llm.joins import lookup_join, get_shuffle_partitions
from tracecost.llm.ngrams import (
    BOUNDARY,
    Sharding,
    compression_sort_order,
    count_distinct,
    tokens,
)
from tracecost.llm.shards import (
    PACKED_SCHEMA,
    sum_packed_by_key,
    group_indices_by_shard,
    pack_by_shard,
    pack_rows,
    hash_keys,
    map_shards,
    iter_partial_sums,
    sum_by_key,
    unpack_batches,
)
from tracecost.sources.frames import create_broadcastable_df
from tracecost.sources.storage import materialize, generate_unique_name

# Larger counts are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_BLOCK_BYTES = 4 << 20
_NGRAM_BATCH_SIZE = 1 << 17
_MAX_REPLICATED_SHARDS = 1_000
_TABLE_SCHEMAS = {
    "words": "word long, count long",
    "ngrams": "shard int, packed array<binary>, tokens long, rare array<long>, tallies array<long>",
    "contexts": PACKED_SCHEMA,
    "summary": (
        "n_tokens long, n_types long, frequent_from long, n_shards int, shard_tokens long, "
        "freed double, discounts array<array<double>>"
    ),
}
_TOKEN_SUMS_SCHEMA = (
    "hash long, number long, tokens long, ends long, known long, "
    "log_counts double, log_probability double"
)
# Tags for the kinds of rows shuffled to a shard, in arrival order.
_NGRAMS, _CONTEXTS, _RARE_WORDS, _REQUESTS = range(4)


def good_turing_discounts(count_of_counts: Sequence[int]) -> list[float]:
    """Compute Katz discounts for counts 0 to 6 from the number of n-grams with each count.

    Small or heavily duplicated corpora can produce a discount outside (0, 1]. In that case the
    count cutoff is lowered, with absolute discounting of small counts by 0.5 as the final fallback.
    """
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if (
            not all(count_of_counts[1 : cutoff + 1])
            or (cutoff + 1) * count_of_counts[cutoff + 1] >= count_of_counts[1]
        ):
            continue
        correction = (cutoff + 1) * count_of_counts[cutoff + 1] / count_of_counts[1]
        turing_ratios = [
            (r + 1) * count_of_counts[r + 1] / (r * count_of_counts[r])
            for r in range(1, cutoff + 1)
        ]
        discounts = [(ratio - correction) / (1 - correction) for ratio in turing_ratios]
        if all(0 < discount <= 1 for discount in discounts):
            return [1.0, *discounts] + [1.0] * (MAX_DISCOUNTED_COUNT + 1 - cutoff)
    return [
        1.0,
        *(1 - 0.5 / count for count in range(1, MAX_DISCOUNTED_COUNT + 1)),
        1.0,
    ]


@dataclass(frozen=True)
class Smoothing:
    """Discounts for each n-gram order and the count mass they free from ``n_tokens`` unigrams.

    If discounting frees no mass, one unseen event is added to the total so that no text has zero
    probability.
    """

    discounts: np.ndarray
    n_tokens: int
    freed: float

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * self.discounts[order - 1].take(counts, mode="clip")

    def word_log_probability(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram log10 probabilities. The unknown word receives all the freed mass."""
        mass = np.where(counts > 0, self.discounted(1, counts), self.freed or 1)
        return np.log10(mass / (self.n_tokens + (self.freed == 0)))


class _LookupTable:
    """Value columns indexed by unique 64-bit keys. Missing keys return zeros."""

    def __init__(self, keys: np.ndarray, *columns: np.ndarray) -> None:
        self.keys = pd.Index(keys)
        self.columns = [np.append(column, 0) for column in columns]

    @classmethod
    def of(cls, batches: Sequence[pa.RecordBatch], floats: int = 0) -> _LookupTable:
        """Build a table from packed records with a key, a count and ``floats`` float columns."""
        empty_columns = [np.zeros(0, np.int64)] * (2 + floats)
        return cls(
            *map(np.concatenate, zip(empty_columns, *unpack_batches(batches, floats)))
        )

    def get(self, keys: np.ndarray) -> list[np.ndarray]:
        indices = self.keys.get_indexer(keys)
        return [column[indices] for column in self.columns]


def _group_by_kind(
    batches: Iterator[pa.RecordBatch],
) -> dict[int, Iterable[pa.RecordBatch]]:
    """Group a shard's batches by kind, buffering model data in lists and streaming requests."""
    batches_by_kind = defaultdict(list)
    for kind, group in groupby(batches, lambda batch: batch["kind"][0].as_py()):
        if kind == _REQUESTS:
            batches_by_kind[kind] = group
            break
        batches_by_kind[kind] = list(group)
    return batches_by_kind


class _Shard:
    """One model shard, held in memory by a task."""

    def __init__(
        self, sharding: Sharding, smoothing: Smoothing, batches_by_kind: dict
    ) -> None:
        self.sharding = sharding
        self.smoothing = smoothing
        self.rare_words = _LookupTable.of(batches_by_kind[_RARE_WORDS])
        self.contexts = _LookupTable.of(batches_by_kind[_CONTEXTS], floats=1)
        self.stored = batches_by_kind[_NGRAMS]
        self.counts: dict[int, _LookupTable] = {}

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        if not self.stored:
            return np.zeros((order, 0), np.int64), np.zeros(0, np.int64)
        *codes, counts = next(unpack_batches(self.stored))
        ngrams = np.stack(codes[-order:])
        return (
            (ngrams, counts) if order == len(codes) else count_distinct(ngrams, counts)
        )

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        order = len(ngrams)
        if order == 1:
            counts = self.sharding.frequent_counts(ngrams[0])
            is_rare = ngrams[0] < 0
            counts[is_rare] = self.rare_words.get(ngrams[0][is_rare])[0]
            return counts
        if order not in self.counts:
            known_ngrams, counts = self.ngrams(order)
            self.counts[order] = _LookupTable(hash_keys(known_ngrams), counts)
        return self.counts[order].get(hash_keys(ngrams))[0]

    def log_probability(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each n-gram's last word given its context."""
        if len(ngrams) == 1:
            return self.smoothing.word_log_probability(self.count(ngrams))
        mass = self.smoothing.discounted(len(ngrams), self.count(ngrams))
        seen = mass > 0
        total, log_backoff = self.contexts.get(hash_keys(ngrams[:-1]))
        result = np.empty(len(mass))
        result[seen] = np.log10(mass[seen] / total[seen])
        result[~seen] = log_backoff[~seen] + self.log_probability(ngrams[1:, ~seen])
        return result

    def context_sums(self, order: int) -> Iterator[list[np.ndarray]]:
        """Yield each context's words with partial sums of count, freed mass and lower-order mass.

        Lower-order mass is the probability, at ``order - 1``, of the words seen after the context.
        """
        all_ngrams, all_counts = self.ngrams(order)
        for start in range(0, len(all_counts), _NGRAM_BATCH_SIZE):
            batch_slice = slice(start, start + _NGRAM_BATCH_SIZE)
            ngrams = all_ngrams[:, batch_slice]
            counts = all_counts[batch_slice]
            freed_mass = counts - self.smoothing.discounted(order, counts)
            lower_order_mass = 10 ** self.log_probability(ngrams[1:])
            yield sum_by_key(
                [*ngrams[:-1], counts, freed_mass, lower_order_mass], order - 1
            )


@dataclass(frozen=True)
class KatzModel:
    """A persisted Katz backoff model. ``n_types`` is the number of distinct tokens."""

    spark: SparkSession
    path: str
    sharding: Sharding
    smoothing: Smoothing
    n_types: int
    frequent_from: int

    @property
    def order(self) -> int:
        return len(self.smoothing.discounts)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        summary = _read(spark, path, "summary").first()
        frequent_vocab = _frequent_words(
            _read(spark, path, "words"), summary.frequent_from
        )
        sharding = Sharding(*frequent_vocab, summary.n_shards, summary.shard_tokens)
        smoothing = Smoothing(
            np.array(summary.discounts), summary.n_tokens, summary.freed
        )
        return cls(
            spark, path, sharding, smoothing, summary.n_types, summary.frequent_from
        )

    def table(self, name: str) -> DataFrame:
        return _read(self.spark, self.path, name)

    def with_rare_counts(
        self, requests: DataFrame, handler: Callable[..., Iterator]
    ) -> DataFrame:
        """Apply ``handler(rare_word_counts, batches)`` to packed requests sharded by word."""

        def process_shard(_: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            batches_by_kind = _group_by_kind(batches)
            return handler(
                _LookupTable.of(batches_by_kind[_RARE_WORDS]),
                batches_by_kind[_REQUESTS],
            )

        n_shards = self.sharding.n_shards
        rare_words_df = pack_rows(
            self.table("words").where(col("count") < self.frequent_from), n_shards
        )
        tagged_df = _tag_with_kind(rare_words_df, _RARE_WORDS).union(
            _tag_with_kind(requests, _REQUESTS)
        )
        return map_shards(tagged_df, n_shards, PACKED_SCHEMA, process_shard)


def _read(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(_TABLE_SCHEMAS[name]).parquet(f"{path}/{name}")


def _tag_with_kind(df: DataFrame, kind: int) -> DataFrame:
    return df.select("shard", "packed", lit(kind).alias("kind"))


def fit_katz_model(
    docs: DataFrame,
    path: str,
    *,
    order: int = 2,
    text_col: str = "text",
    shard_tokens: int = 4_000_000,
    frequent_words: int = 1 << 20,
) -> KatzModel:
    """Fit a model on all texts, including duplicates, and write it to a new directory.

    Texts are split on ASCII whitespace, A-Z is lowercased, and words are identified by a 63-bit
    hash. An end token is appended to each text, so a null or empty text has only that token. A
    model fitted on an empty corpus contains only the unknown word and scores every text 0.
    ``shard_tokens`` bounds memory per task and ``frequent_words`` bounds the size of the short-code
    table; neither affects the probabilities.
    """
    if order < 2:
        raise ValueError("a backoff model has an order of 2 or more")
    spark = docs.sparkSession
    texts = docs.select(sanitize_text(text_col).alias("text"))
    _count_words(texts).write.parquet(f"{path}/words")
    words = _read(spark, path, "words")
    types_by_count, n_tokens = _count_histogram(words)
    n_types = sum(types_by_count.values())
    min_frequent_count = _frequency_cutoff(types_by_count, frequent_words)
    n_shards = max(1, math.ceil(n_tokens / shard_tokens))
    sharding = Sharding(
        *_frequent_words(words, min_frequent_count), n_shards, shard_tokens
    )

    _count_ngrams(texts, sharding, order).write.partitionBy("shard").parquet(
        f"{path}/ngrams"
    )
    count_of_counts = np.zeros((order, MAX_DISCOUNTED_COUNT + 2), np.int64)
    count_of_counts[0] = [
        types_by_count.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)
    ]
    shard_histograms = _read(spark, path, "ngrams").select(posexplode("tallies"))
    for pos, n_ngrams in shard_histograms.groupBy("pos").sum("col").collect():
        count_of_counts[1:].flat[pos] = n_ngrams
    discounts = [good_turing_discounts(row) for row in count_of_counts.tolist()]
    freed_mass = float(
        np.arange(count_of_counts.shape[1])
        * count_of_counts[0]
        @ (1 - np.array(discounts[0]))
    )
    smoothing = Smoothing(np.array(discounts), n_tokens, freed_mass)

    model = KatzModel(spark, path, sharding, smoothing, n_types, min_frequent_count)
    for ngram_order in range(2, order + 1):
        weights = _backoff_weights(model, ngram_order).repartitionById(
            n_shards, col("shard")
        )
        weights.write.mode("append").partitionBy("shard").parquet(f"{path}/contexts")
    summary = {
        "n_tokens": n_tokens,
        "n_types": n_types,
        "frequent_from": min_frequent_count,
        "n_shards": n_shards,
        "shard_tokens": shard_tokens,
        "freed": freed_mass,
        "discounts": discounts,
    }
    create_broadcastable_df(spark, [summary], _TABLE_SCHEMAS["summary"]).write.parquet(
        f"{path}/summary"
    )
    return model


def _count_words(texts: DataFrame) -> DataFrame:
    n_partitions = get_shuffle_partitions(texts)

    def count_block(block: pa.RecordBatch) -> tuple:
        words, counts = np.unique(tokens(block["text"])[0], return_counts=True)
        return pack_by_shard(words % n_partitions, [words, counts])

    return sum_packed_by_key(
        map_blocks(texts, PACKED_SCHEMA, count_block, _BLOCK_BYTES),
        n_partitions,
        _TABLE_SCHEMAS["words"],
        1,
    )


def _count_histogram(words: DataFrame) -> tuple[dict[int, int], int]:
    """Return the number of distinct words with each count, and the total number of tokens.

    Counts of 8 or more are rounded down to a power of two.
    """
    count_bucket = expr("IF(count < 8, count, shiftleft(1L, length(bin(count)) - 1))")
    rows = words.groupBy(count_bucket).agg(F.count("*"), F.sum("count")).collect()
    return {count: n_types for count, n_types, _ in rows}, sum(row[2] for row in rows)


def _frequency_cutoff(types_by_count: dict[int, int], max_words: int) -> int:
    """Return the lowest count in the histogram with at most ``max_words`` words at or above it."""
    cutoff = np.iinfo(np.int64).max
    for count in sorted(types_by_count, reverse=True):
        max_words -= types_by_count[count]
        if max_words < 0:
            break
        cutoff = count
    return cutoff


def _frequent_words(words: DataFrame, min_count: int) -> tuple[pd.Index, np.ndarray]:
    frequent = words.where(col("count") >= min_count).toArrow()
    ranked = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    return pd.Index(ranked["word"].to_numpy()), ranked["count"].to_numpy()


def _count_ngrams(texts: DataFrame, sharding: Sharding, order: int) -> DataFrame:
    def pack_ngrams(ngrams: np.ndarray, counts: np.ndarray) -> list[bytes]:
        sort_order = compression_sort_order(ngrams)
        return [pack(column[sort_order]) for column in (*ngrams, counts)]

    def count_block(block: pa.RecordBatch) -> tuple:
        ngrams, counts = count_distinct(sharding.ngrams(block["text"], order)[0])
        indices_by_shard = dict(group_indices_by_shard(sharding.shards(ngrams)))
        return list(indices_by_shard), [
            pack_ngrams(ngrams[:, idx], counts[idx])
            for idx in indices_by_shard.values()
        ]

    def merge_shard(shard: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        ((*codes, counts),) = iter_partial_sums(
            unpack_batches(batches), order, most_keys=math.inf
        )
        ngrams = np.stack(codes)
        counts_by_order = [
            *(count_distinct(ngrams[-n:], counts)[1] for n in range(2, order)),
            counts,
        ]
        count_of_counts = [
            np.sum(order_counts == r)
            for order_counts in counts_by_order
            for r in range(MAX_DISCOUNTED_COUNT + 2)
        ]
        rare_words = np.unique(ngrams[-1][ngrams[-1] < 0])
        yield [shard], [pack_ngrams(ngrams, counts)], [counts.sum()], [rare_words], [
            count_of_counts
        ]

    partial_counts = map_blocks(texts, PACKED_SCHEMA, count_block, _BLOCK_BYTES)
    return map_shards(
        partial_counts, sharding.n_shards, _TABLE_SCHEMAS["ngrams"], merge_shard
    )


def _backoff_weights(model: KatzModel, order: int) -> DataFrame:
    """Compute the ``contexts`` rows for one n-gram order. Lower orders must already be written."""
    sharding = model.sharding
    smoothing = model.smoothing
    n_shards = model.sharding.n_shards

    def sum_contexts(_: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for sums in _Shard(sharding, smoothing, _group_by_kind(batches)).context_sums(
            order
        ):
            yield pack_by_shard(hash_keys(sums[: order - 1]) % n_shards, sums)

    def compute_weights(_: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        ((*words, count, freed_mass, lower_order_mass),) = iter_partial_sums(
            unpack_batches(batches, 2), order - 1, math.inf
        )
        total = count + (freed_mass == 0)
        log_backoff = np.log10(
            np.where(freed_mass == 0, 1, freed_mass) / total / (1 - lower_order_mass)
        )
        first_shard, shard_span = sharding.spread(words[-1])
        replicated = [
            column.repeat(shard_span)
            for column in (hash_keys(words), total, log_backoff)
        ]
        yield pack_by_shard(
            concat_ranges(first_shard, shard_span) % n_shards, replicated
        )

    def lookup_rare_counts(
        rare_counts: _LookupTable, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple]:
        for words, shards in iter_partial_sums(unpack_batches(batches), 2):
            yield pack_by_shard(shards, [words, *rare_counts.get(words)])

    requests = pack_rows(
        model.table("ngrams").selectExpr("explode(rare)", "BIGINT(shard)"), n_shards
    )
    tagged_df = _tag_with_kind(
        model.with_rare_counts(requests, lookup_rare_counts), _RARE_WORDS
    )
    tagged_df = tagged_df.union(_tag_with_kind(model.table("ngrams"), _NGRAMS))
    if order > 2:
        tagged_df = tagged_df.union(_tag_with_kind(model.table("contexts"), _CONTEXTS))
    return map_shards(
        map_shards(tagged_df, n_shards, PACKED_SCHEMA, sum_contexts),
        n_shards,
        PACKED_SCHEMA,
        compute_weights,
    )


def score_texts(
    docs: DataFrame, model: KatzModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the log10 probability of each text and its end token, plus diagnostics.

    ``n_tokens`` includes the end token, and ``n_known`` counts the in-vocabulary tokens.
    ``base_score`` is the baseline score under a unigram model with add-one smoothing.
    """
    key_col = f"key_{generate_unique_name()}"
    text = sanitize_text(text_col)
    # Including the document ID guards against text hash collisions and packs into about one byte.
    doc_id = coalesce(col("doc_id").cast("long"), lit(0))
    keyed_df = docs.withColumn(
        key_col, struct(doc_id.alias("number"), xxhash64(text).alias("hash"))
    )
    token_sums = _score_tokens(
        keyed_df.select(f"{key_col}.*", text.alias("text")), model
    )

    # Duplicate rows share a key and each adds its sums and one end token, so divide by `ends`.
    base_log_total = math.log10(model.smoothing.n_tokens + model.n_types + 1)
    fields = {
        "n_tokens": expr("tokens DIV ends"),
        "n_known": expr("known DIV ends"),
        "base_score": (col("log_counts") - col("tokens") * base_log_total)
        / col("ends"),
        "score": col("log_probability") / col("ends"),
    }
    result_col = f"scores_{generate_unique_name()}"
    scores = token_sums.select(
        struct("number", "hash").alias(key_col),
        struct(*(value.alias(name) for name, value in fields.items())).alias(
            result_col
        ),
        "ends",
    )
    scores = materialize(scores, "scores")
    scored_df = lookup_join(
        keyed_df, scores.drop("ends"), key_col, counts=scores.select(key_col, "ends")
    )
    return add_fields(scored_df, col(result_col), [*fields, key_col, result_col])


def _score_tokens(texts: DataFrame, model: KatzModel) -> DataFrame:
    """Score tokens in their shards and aggregate the results per text.

    A shard has no counts for rare words, so it scores them as unknown and records each occurrence.
    The task that holds the word's count then adds a correction.
    """
    sharding = model.sharding
    smoothing = model.smoothing
    n_shards = sharding.n_shards
    n_partitions = get_shuffle_partitions(texts)
    end_code = sharding.codes(np.array([BOUNDARY]))

    def score_shard(_: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        batches_by_kind = _group_by_kind(batches)
        shard = _Shard(sharding, smoothing, batches_by_kind)
        rare_occurrences = []

        def score_request(request: list[np.ndarray]) -> tuple:
            hashes, doc_ids, lengths, *codes = request
            ngrams = np.stack(codes)
            bounds = lengths_to_bounds(lengths)
            counts = shard.count(ngrams[-1:])
            rare_idx = np.flatnonzero(ngrams[-1] < 0)
            text_idx = np.searchsorted(bounds, rare_idx, "right") - 1
            uses_unigram = (shard.count(ngrams[-2:, rare_idx]) == 0).astype(np.int64)
            rare_occurrences.append(
                np.stack(
                    [
                        ngrams[-1, rare_idx],
                        hashes[text_idx],
                        doc_ids[text_idx],
                        uses_unigram,
                    ]
                )
            )
            return (
                hashes,
                doc_ids,
                lengths,
                row_sums(ngrams[-1] == end_code, bounds),
                row_sums(counts > 0, bounds),
                row_sums(np.log10(counts + 1), bounds, float),
                row_sums(shard.log_probability(ngrams), bounds, float),
            )

        for batch in batches_by_kind[_REQUESTS]:
            for sums in iter_partial_sums(
                map(score_request, unpack_batches([batch])), 2
            ):
                yield pack_by_shard(sums[0] % n_shards, sums)
            rare_columns = np.hstack(rare_occurrences)
            rare_occurrences.clear()
            yield pack_by_shard(rare_columns[0] % n_shards, rare_columns)

    def correct_rare_scores(
        rare_counts: _LookupTable, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple]:
        def to_partial_sums(columns: list[np.ndarray]) -> list[np.ndarray]:
            match columns:
                case [words, hashes, doc_ids, uses_unigram]:
                    (counts,), zeros = rare_counts.get(words), np.zeros_like(words)
                    log_prob_delta = np.subtract(
                        *map(smoothing.word_log_probability, (counts, zeros))
                    )
                    corrections = (
                        np.sign(counts),
                        np.log10(counts + 1),
                        uses_unigram * log_prob_delta,
                    )
                    return [hashes, doc_ids, zeros, zeros, *corrections]
                case [*int_columns, log_counts, log_probability]:
                    return [
                        *int_columns,
                        log_counts.view(float),
                        log_probability.view(float),
                    ]

        for sums in iter_partial_sums(map(to_partial_sums, unpack_batches(batches)), 2):
            yield pack_by_shard(sums[0] % n_partitions, sums)

    shard_scores = map_shards(
        _requests_by_shard(texts, model), n_shards, PACKED_SCHEMA, score_shard
    )
    return sum_packed_by_key(
        model.with_rare_counts(shard_scores, correct_rare_scores),
        n_partitions,
        _TOKEN_SUMS_SCHEMA,
        2,
    )


def _requests_by_shard(texts: DataFrame, model: KatzModel) -> DataFrame:
    """Union each shard's model rows with scoring requests for the n-grams routed to it."""
    sharding = model.sharding
    order = model.order
    n_replicas = _shard_replica_count(model)

    def build_requests(block: pa.RecordBatch) -> tuple:
        ngrams, bounds = sharding.ngrams(block["text"], order)
        text_idx, shard_requests = row_numbers(bounds), []
        for shard, idx in group_indices_by_shard(sharding.shards(ngrams)):
            text_bounds = run_bounds(text_idx[idx])
            keys = (
                block[name].to_numpy()[text_idx[idx[text_bounds[:-1]]]]
                for name in ("hash", "number")
            )
            columns = (*keys, np.diff(text_bounds), *(codes[idx] for codes in ngrams))
            shard_requests.append((shard, list(map(pack, columns))))
        return tuple(zip(*shard_requests))

    model_df = _tag_with_kind(model.table("ngrams"), _NGRAMS)
    model_df = model_df.union(_tag_with_kind(model.table("contexts"), _CONTEXTS))
    model_df = model_df.withColumn("copy", explode(sequence(lit(0), n_replicas - 1)))
    requests = _tag_with_kind(
        map_blocks(texts, PACKED_SCHEMA, build_requests, _BLOCK_BYTES), _REQUESTS
    )
    return model_df.union(
        requests.withColumn("copy", spark_partition_id() % n_replicas)
    )


def _shard_replica_count(model: KatzModel) -> Column:
    """Return the replica count for a row's shard, above 1 if a very frequent n-gram skews it."""
    n_replicas = ceil(col("tokens") / (2 * model.sharding.shard_tokens)).cast("int")
    skewed_shards = (
        model.table("ngrams")
        .select("shard", n_replicas.alias("copies"))
        .where("copies > 1")
    )
    largest_shards = skewed_shards.orderBy(desc("copies")).take(_MAX_REPLICATED_SHARDS)
    replicas_by_shard = create_map(
        *(lit(value) for row in largest_shards for value in row)
    )
    return (
        coalesce(try_element_at(replicas_by_shard, "shard"), lit(1))
        if largest_shards
        else lit(1)
    )
