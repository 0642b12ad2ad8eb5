"""Encode n-grams as columns of word codes and partition them into task-sized shards.

A frequent word is encoded as its frequency rank, and any other word as its hash with the sign bit
set. This gives every word a code while sending only a bounded lookup table to the tasks, and most
codes pack into two bytes. N-grams are sharded by their last two words, which co-locates each
n-gram with the lower-order n-grams it backs off to.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tracecost.llm.arrays import lengths_to_bounds, chunk_slices, mix64, concat_ranges
from tracecost.llm.shards import sum_by_key
from tracecost.llm.words import split_words

# Tokenizing and hashing are much faster on chunks that fit in the CPU cache.
_CACHE_BLOCK_BYTES = 1 << 18
_INT64_MIN = np.iinfo(np.int64).min
# Hash of the end-of-text token, which is also used to pad the start of a text.
BOUNDARY = -1


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative hashes of each text's words and end token, and the text bounds."""
    hashes, lengths = [], []
    for chunk in chunk_slices(pc.binary_length(texts).to_numpy(), _CACHE_BLOCK_BYTES):
        words = split_words(texts[chunk])
        negative_hashes = words.hashes().view(np.int64) | _INT64_MIN
        hashes.append(np.insert(negative_hashes, words.bounds[1:], BOUNDARY))
        lengths.append(np.diff(words.bounds) + 1)
    return np.concatenate(hashes), lengths_to_bounds(np.concatenate(lengths))


def count_distinct(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the distinct n-grams and their frequencies, weighted by ``counts`` if given."""
    counts = np.ones(ngrams.shape[1], np.int64) if counts is None else counts
    *codes, totals = sum_by_key([*ngrams, counts], len(ngrams))
    return np.stack(codes), totals


def compression_sort_order(ngrams: np.ndarray) -> np.ndarray:
    """Return sort indices that group n-grams by context so that they compress well."""
    return np.argsort(ngrams[-2] << 32 | ngrams[-1] & 0xFFFFFFFF)


@dataclass(frozen=True)
class Sharding:
    """Frequent-word hashes and counts in rank order, plus the number and size of the shards."""

    frequent: pd.Index
    counts: np.ndarray
    n_shards: int
    shard_tokens: int

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        ranks = self.frequent.get_indexer(hashes)
        return np.where(ranks >= 0, ranks, hashes)

    def frequent_counts(self, codes: np.ndarray) -> np.ndarray:
        """Return each word's count, or 0 if it is not in the frequent-word table."""
        if not len(self.counts):
            return np.zeros_like(codes)
        return self.counts.take(codes, mode="clip") * (codes >= 0)

    def ngrams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token, and the text bounds."""
        hashes, bounds = tokens(texts)
        codes = self.codes(hashes)
        lengths = np.diff(bounds)
        ngrams = np.stack([np.roll(codes, lag) for lag in reversed(range(order))])
        for lag in range(1, order):
            ngrams[-1 - lag, concat_ranges(bounds[:-1], np.minimum(lengths, lag))] = (
                codes[-1]
            )
        return ngrams, bounds

    def spread(self, context_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard and the number of shards for each context word's n-grams."""
        shard_span = 1 + self.frequent_counts(context_words) * 8 // self.shard_tokens
        return _hash_codes(context_words) % self.n_shards, np.minimum(
            shard_span, self.n_shards
        )

    def shards(self, ngrams: np.ndarray) -> np.ndarray:
        first_shard, shard_span = self.spread(ngrams[-2])
        return (first_shard + _hash_codes(ngrams[-1]) % shard_span) % self.n_shards


def _hash_codes(codes: np.ndarray) -> np.ndarray:
    return (mix64(codes) >> np.uint64(1)).view(np.int64)
