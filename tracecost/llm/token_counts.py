"""Count tokens with a public tokenizer, keeping the token IDs local to each task.

Texts are grouped into batches of equal byte size. Long texts are split at points that no token can
span, and segments are deduplicated within a batch before encoding: tokenizers scale superlinearly
on long input, and segments of prose repeat frequently.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from tracecost.llm.arrays import binary_array, byte_view, chunk_slices, row_sums
from tracecost.llm.blocks import annotate

BATCH_BYTES = 8 << 20
_LONG_TEXT_BYTES = 128
_BYTES_PER_CALL = 1 << 18
# Matches a token with a space after a non-space. Byte-level vocabularies encode a space as Ġ,
# and the first byte of a no-break space, before which text is never split, as Â.
_CROSSES_SPLIT_PATTERN = re.compile("[^ ▁][ ▁]|[^Ġ]Ġ(?!Â)")
# A splitting strategy is only used if it preserves the token count of this synthetic text.
_PROBE_TEXT = (
    " It's 12 o'clock,  isn't it ?\n\tnaïve   café <s> x ▁ 語 . <|endoftext|> 1 's " * 4
)


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer wrapper that returns only token counts and splits its input where safe.

    ``restores_space`` means the tokenizer prepends a space to every input, so the space at each
    split point is dropped.
    """

    lengths: Callable[[list[str]], list[int]]
    can_split: bool = False
    restores_space: bool = False

    @classmethod
    def load(cls, path: str | Path) -> TokenCounter:
        """Load a SentencePiece ``.model`` or a Tokenizers ``.json`` file.

        Splitting is disabled if the tokenizer's tokens or normalisation can span spaces.
        """
        loaders = {".model": _load_sentencepiece, ".json": _load_tokenizers}
        if Path(path).suffix not in loaders:
            raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
        token_counts, vocab = loaders[Path(path).suffix](str(path))
        base_counter = cls(token_counts)
        if not any(map(_CROSSES_SPLIT_PATTERN.search, vocab)):
            for restores_space in (False, True):
                split_counter = dataclasses.replace(
                    base_counter, can_split=True, restores_space=restores_space
                )
                if split_counter.count(
                    pa.array([_PROBE_TEXT])
                ).tolist() == token_counts([_PROBE_TEXT]):
                    return split_counter
        return base_counter

    def count(self, texts: pa.Array) -> np.ndarray:
        segments, bounds = self._segments(texts)
        segments = segments.dictionary_encode()
        distinct_segments = segments.dictionary.cast(pa.large_string())
        counts = np.zeros(len(distinct_segments), np.int64)
        for chunk in chunk_slices(
            pc.binary_length(distinct_segments).to_numpy(), _BYTES_PER_CALL
        ):
            counts[chunk] = self.lengths(distinct_segments[chunk].to_pylist())
        return row_sums(counts[segments.indices.to_numpy()], bounds)

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts and return all segments with the bounds that group them by text."""
        data, bounds = byte_view(texts)
        split_points = (
            _find_safe_split_points(data, bounds) if self.can_split else bounds[:0]
        )
        splits_before = np.searchsorted(split_points, bounds)
        if self.restores_space:
            data = np.delete(data, split_points)
            split_points = split_points - np.arange(len(split_points))
            bounds = bounds - splits_before
        starts = np.insert(split_points, splits_before, bounds)
        return binary_array(data, starts), splits_before + np.arange(len(bounds))


def _find_safe_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of single spaces between two visible characters in long texts.

    Visible means printable ASCII or a two-byte character from U+00C0 upward. This excludes all
    whitespace and the SentencePiece space marker.
    """
    is_printable = (data > 0x20) & (data < 0x7F)
    is_lead_byte = (data >= 0xC3) & (data <= 0xDF)
    is_safe = data == 0x20
    is_safe[:-1] &= (is_printable | is_lead_byte)[1:]
    is_printable[1:] |= is_lead_byte[:-1]
    is_safe[1:] &= is_printable[:-1]
    sizes = np.diff(bounds)
    is_safe &= np.repeat(sizes > _LONG_TEXT_BYTES, sizes)
    is_safe[bounds[:-1][sizes > 0]] = is_safe[bounds[1:][sizes > 0] - 1] = False
    return np.flatnonzero(is_safe)


def _load_sentencepiece(path: str) -> tuple[Callable, Iterable[str]]:
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)

    def get_token_counts(texts: list[str]) -> list[int]:
        return list(map(len, tokenizer.encode(texts, num_threads=1)))

    return get_token_counts, tokenizer.id_to_piece(
        list(range(tokenizer.get_piece_size()))
    )


def _load_tokenizers(path: str) -> tuple[Callable, Iterable[str]]:
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def get_token_counts(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    return get_token_counts, tokenizer.get_vocab()


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    *,
    text_col: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, both 0 for null or empty text.

    The count matches tokenizing the whole text without added special tokens, truncation or
    padding.
    """
    return annotate(
        docs,
        text_col,
        "n_bytes long, n_tokens long",
        lambda texts: (pc.binary_length(texts), counter.count(texts)),
        batch_bytes,
    )
