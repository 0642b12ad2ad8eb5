"""Vectorized word splitting, shingling and character mapping over a batch of texts."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracecost.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    lengths_to_bounds,
    byte_view,
    mix64,
    concat_ranges,
    row_numbers,
    row_sums,
    run_bounds,
)

# Regex classes for the bytes that make up a word. Both include all non-ASCII characters.
NOT_SPACE = r"[^\x20\x09-\x0D]"
NOT_PUNCTUATION = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as byte ranges of ``data``. ``bounds`` groups them by text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        word_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts, self.lengths)
        ]
        return binary_array(word_bytes, lengths_to_bounds(self.lengths))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_tail_blocks)
        tail_blocks = blocks[self.starts[word_idx] + offsets]
        tail_blocks &= _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - offsets, 8)]
        hashes[long_words] += row_sums(
            mix64(tail_blocks ^ mix64(offsets)),
            lengths_to_bounds(n_tail_blocks),
            np.uint64,
        )
        return mix64(hashes + self.lengths.astype(np.uint64))


def split_words(texts: pa.Array, byte_class: str = NOT_SPACE) -> Words:
    """Lowercase ASCII letters and split each text into maximal runs of ``byte_class`` bytes."""
    raw_bytes, text_bounds = byte_view(texts)
    data = raw_bytes.tobytes().lower()
    matches_class = re.compile(byte_class).match
    in_word = np.frombuffer(
        data.translate(bytes(bool(matches_class(chr(b))) for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return Words(data, starts, lengths, np.searchsorted(starts, text_bounds))


def shingles(
    hashes: np.ndarray, bounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and row bounds of ``size``-word shingles. A shorter non-empty row gets one."""
    n_words = np.diff(bounds)
    n_shingles = np.maximum(n_words - size + 1, np.minimum(n_words, 1))
    starts = concat_ranges(bounds[:-1], n_shingles)
    row_ends = np.repeat(bounds[1:], n_shingles)
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(size):
        combined *= GOLDEN_GAMMA
        combined += hashes.take(starts + offset, mode="clip") * (
            starts + offset < row_ends
        )
    return mix64(combined), lengths_to_bounds(n_shingles)


def count_prior_occurrences(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each value within its row."""
    keys = hashes + row_numbers(bounds).astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    run_lengths = np.diff(run_bounds(keys[order]))
    # Only duplicates need the much slower stable sort, which preserves text order.
    duplicate_idx = np.sort(order[np.repeat(run_lengths > 1, run_lengths)])
    duplicate_idx = duplicate_idx[np.argsort(keys[duplicate_idx], kind="stable")]
    prior_counts = np.zeros(len(keys), np.int64)
    prior_counts[duplicate_idx] = concat_ranges(
        np.zeros_like(run_lengths[run_lengths > 1]), run_lengths[run_lengths > 1]
    )
    return prior_counts


def map_characters(
    texts: pa.Array, func: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``func(char)`` for all characters, plus text bounds. Each distinct one is mapped once."""
    data, _ = byte_view(texts)
    code_points = np.frombuffer(
        data.tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    counts = np.bincount(code_points)
    lookup_table = np.zeros(len(counts), np.uint32)
    lookup_table[counts > 0] = [
        func(chr(code_point)) for code_point in np.flatnonzero(counts)
    ]
    return lookup_table[code_points], lengths_to_bounds(
        pc.utf8_length(texts).to_numpy()
    )
