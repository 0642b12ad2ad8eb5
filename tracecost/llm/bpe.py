"""Batched byte-level BPE encoding and decoding.

Each task deduplicates the words in a large block of the corpus and indexes their positions by
token pair. Each merge is then one vectorised step over the whole block, regardless of how many
documents and words contain the pair. Blocks are independent, so no shuffle is needed.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tracecost.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    byte_view,
    chunk_slices,
    list_array,
    run_bounds,
)
from tracecost.llm.blocks import annotate

# Pre-tokenization pattern that public byte-level vocabularies use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

REPLAY_BYTES = 8 << 20
_ID_BATCH_SIZE = 1 << 18
_NO_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by id, with the pair behind each merge. A token's id is its rank."""

    tokens: pa.Array
    byte_ids: np.ndarray
    parts: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pattern: str

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls.from_ranks(
            {base64.b64decode(t): int(rank) for t, _, rank in lines}, pattern
        )

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Reconstruct the merges from token ranks, rejecting ranks BPE training cannot produce."""
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        size = max(ranks.values()) + 1
        tokens = [None] * size
        parts = np.full((size, 2), _NO_TOKEN)
        for token, rank in ranks.items():
            tokens[rank] = token
            if len(token) > 1:
                parts[rank] = _find_last_merge(token, ranks)
        merged_ids = np.flatnonzero(parts[:, 0] != _NO_TOKEN)
        # Append a sentinel larger than any pair key so that searchsorted always stays in bounds.
        keys = np.append(parts[merged_ids] @ [size, 1], size * size)
        order = np.argsort(keys)
        return cls(
            tokens=pa.array(tokens, pa.large_binary()),
            byte_ids=np.array(
                [ranks[bytes([value])] for value in range(256)], np.int32
            ),
            parts=parts.astype(np.int32),
            pair_keys=keys[order],
            pair_ranks=np.append(merged_ids, _NO_TOKEN).astype(np.int32)[order],
            pattern=pattern,
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token's rank for each pair, or -1 if the pair has no merge."""
        keys = left.astype(np.int64) * len(self.tokens) + right
        idx = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[idx] == keys, self.pair_ranks[idx], _NO_TOKEN)


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Apply all lower-ranked merges to a token's bytes and return the two remaining token ids."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in pairwise(parts)
        ]
        if min(pair_ranks) >= token_rank:
            raise ValueError(f"token {token_rank} is not a merge of two earlier tokens")
        i = pair_ranks.index(min(pair_ranks))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]


class _MergeReplay:
    """Applies merges to words stored as doubly linked token lists, indexing pairs by merge rank."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, self.bounds = byte_view(words)
        self.vocabulary = vocabulary
        # The slot after the last byte is a sentinel for "no neighbour" at either end of a word.
        self.edge = len(data)
        self.tokens = np.append(vocabulary.byte_ids[data], np.int32(_NO_TOKEN))
        self.following = np.arange(1, self.edge + 2, dtype=np.int32)
        self.preceding = self.following - 2
        self.following[self.bounds[1:] - 1] = self.following[-1] = self.edge
        self.preceding[self.bounds[:-1]] = self.edge
        self.positions: dict[int, list[np.ndarray]] = {}
        self.pending: list[int] = []

    def run(self) -> pa.Array:
        """Apply all merges in rank order and return the token ids of each word."""
        for start in range(0, self.edge, _ID_BATCH_SIZE):
            self._index(
                np.arange(start, min(start + _ID_BATCH_SIZE, self.edge), dtype=np.int32)
            )
        while self.pending:
            rank = heapq.heappop(self.pending)
            self._merge(rank, np.concatenate(self.positions.pop(rank)))
        token_pos = np.flatnonzero(self.tokens != _NO_TOKEN)
        return list_array(
            self.tokens[token_pos], np.searchsorted(token_pos, self.bounds)
        )

    def _index(self, left_pos: np.ndarray) -> None:
        left_pos = left_pos[self.following[left_pos] != self.edge]
        ranks = self.vocabulary.rank_of(
            self.tokens[left_pos], self.tokens[self.following[left_pos]]
        )
        order = np.argsort(ranks)[np.count_nonzero(ranks == _NO_TOKEN) :]
        left_pos, ranks = left_pos[order], ranks[order]
        for start, end in pairwise(run_bounds(ranks).tolist()):
            rank = int(ranks[start])
            if rank not in self.positions:
                heapq.heappush(self.pending, rank)
            self.positions.setdefault(rank, []).append(left_pos[start:end])

    def _merge(self, rank: int, left_pos: np.ndarray) -> None:
        left, right = self.vocabulary.parts[rank]
        # Drop stale entries, where an earlier merge has consumed one of the two tokens.
        left_pos = left_pos[
            (self.tokens[left_pos] == left)
            & (self.tokens[self.following[left_pos]] == right)
        ]
        if not len(left_pos):
            return
        if left == right:
            left_pos = self._without_overlaps(np.unique(left_pos))
        right_pos = self.following[left_pos]
        self.tokens[left_pos], self.tokens[right_pos] = rank, _NO_TOKEN
        self.following[left_pos] = self.following[right_pos]
        self.preceding[self.following[left_pos]] = left_pos
        self._index(np.concatenate([self.preceding[left_pos], left_pos]))

    def _without_overlaps(self, left_pos: np.ndarray) -> np.ndarray:
        """Keep every other position in a run of identical tokens, as merges apply left to right."""
        idx = np.arange(len(left_pos))
        continues_run = np.append(False, self.following[left_pos[:-1]] == left_pos[1:])
        run_start = np.maximum.accumulate(np.where(continues_run, 0, idx))
        return left_pos[(idx - run_start) % 2 == 0]


def _merge_bounds(bounds: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Return the bounds after concatenating consecutive rows into groups of the given sizes."""
    return bounds[lengths_to_bounds(group_sizes)]


def encode_block(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each text as a list of token ids."""
    pretokenize = regex.compile(vocabulary.pattern).findall
    words_by_text = [pa.array(pretokenize(text.as_py()), pa.string()) for text in texts]
    n_words = [len(words) for words in words_by_text]
    words = pa.concat_arrays(words_by_text).dictionary_encode()
    del words_by_text
    ids = _MergeReplay(vocabulary, words.dictionary).run().take(words.indices)
    return list_array(ids.values, _merge_bounds(ids.offsets.to_numpy(), n_words))


def decode_block(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to bytes."""
    chunks = chunk_slices(
        pc.list_value_length(ids).fill_null(0).to_numpy(), _ID_BATCH_SIZE
    )
    return pa.concat_arrays([_decode_chunk(ids[chunk], vocabulary) for chunk in chunks])


def _decode_chunk(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    flat_ids = ids.flatten().fill_null(_NO_TOKEN).to_numpy()
    tokens = vocabulary.tokens.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.tokens)))
    )
    lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
    unknown_pos = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
    has_unknown = np.diff(np.searchsorted(unknown_pos, lengths_to_bounds(lengths))) > 0
    data, bounds = byte_view(tokens)
    decoded = binary_array(data, _merge_bounds(bounds, lengths)).cast(pa.binary())
    return pc.if_else(pc.or_(ids.is_null(), has_unknown), None, decoded)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    block_bytes: int = REPLAY_BYTES,
) -> DataFrame:
    """Add a ``token_ids`` column. Special tokens are encoded as plain text; null gives no tokens.

    Merges are applied once per ``block_bytes`` of text. The block size does not affect the ids.
    """
    return annotate(
        docs,
        text_col,
        "token_ids array<int>",
        lambda texts: [encode_block(texts, vocabulary)],
        block_bytes,
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a binary ``decoded`` column, which is null if the list is null or has an unknown id.

    The result is binary rather than a string because a slice of a text's token ids may end in the
    middle of a multi-byte character.
    """

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return decode_block(ids, vocabulary)

    return df.withColumn("decoded", decode_udf(ids_col))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Run `encode` and `decode` in one UDF, using half the Python workers of separate calls."""

    def encode_and_decode(texts: pa.Array) -> tuple:
        ids = encode_block(texts, vocabulary)
        return ids, decode_block(ids, vocabulary)

    schema_ddl = "token_ids array<int>, decoded binary"
    return annotate(docs, text_col, schema_ddl, encode_and_decode, REPLAY_BYTES)
