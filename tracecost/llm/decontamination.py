"""Benchmark decontamination using a positional inverted index of the training documents.

The index is partitioned by document. Each row is a segment containing the terms and postings for a
few megabytes of text, so posting lists do not grow with the corpus and indexing needs no shuffle.
The index is built once and can be queried with any number of benchmarks. Terms are stored as
strings rather than hashes, so matches are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tracecost.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    byte_view,
    chunk_slices,
    pack,
    concat_ranges,
    row_numbers,
    unpack,
)
from tracecost.llm.blocks import (
    arrow_schema,
    document_key,
    map_blocks,
    record_batch,
    sanitize_text,
)
from tracecost.llm.joins import lookup_join, exclude_documents
from tracecost.llm.words import NOT_PUNCTUATION, split_words
from tracecost.sources.storage import materialize, create_scratch_folder

SEGMENT_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 2 << 20

_DOCUMENT_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
_SEGMENTS_SCHEMA = (
    f"documents array<{_DOCUMENT_KEY_TYPE}>, n_words array<long>, "
    "terms binary, term_lengths binary, frequencies binary, gaps binary"
)
_MATCHES_SCHEMA = f"document {_DOCUMENT_KEY_TYPE}, item_id string, start long, end long"
_CANDIDATE_BATCH_SIZE = 1 << 18
_NO_TERM = -1
# Postings are encoded as ``term * _STRIDE + position``, so all posting lists fit one sorted array.
_STRIDE = 1 << 32


def write_index(
    docs: DataFrame,
    path: str,
    *,
    text_col: str = "text",
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Index every word of every document, write the index to a new directory and return it.

    Tokenization lowercases A-Z and splits on non-alphanumeric ASCII characters.
    """
    keyed_docs = docs.select(
        document_key(text_col).alias("document"), sanitize_text(text_col).alias("text")
    )
    segments = map_blocks(keyed_docs, _SEGMENTS_SCHEMA, _build_segment, segment_bytes)
    # Rows are megabytes each, so the Parquet writer must check its buffer size after every row.
    options = {
        "parquet.page.size.row.check.min": "1",
        "parquet.block.size": str(8 << 20),
    }
    segments.write.options(**options).parquet(path, compression="zstd")
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(path)


def _build_segment(block: pa.RecordBatch) -> list:
    words = split_words(block["text"], NOT_PUNCTUATION)
    encoded = words.strings().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    term_bytes, term_bounds = byte_view(encoded.dictionary)
    frequencies = np.bincount(term_ids)
    positions = np.sort(term_ids * _STRIDE + np.arange(len(term_ids))) & (_STRIDE - 1)
    # Term ids follow first-occurrence order, so first positions increase and are delta-encoded too.
    posting_offsets = lengths_to_bounds(frequencies)[:-1]
    gaps = np.diff(positions, prepend=0)
    gaps[posting_offsets] = np.diff(positions[posting_offsets], prepend=0)
    return [
        pa.ListArray.from_arrays([0, len(block)], block["document"]),
        [np.diff(words.bounds)],
        [term_bytes.tobytes()],
        *([pack(values)] for values in (np.diff(term_bounds), frequencies, gaps)),
    ]


@dataclass(frozen=True)
class _BenchmarkWindows:
    """Sliding word windows of benchmark items: rows of indexes into ``terms``, padded with -1."""

    item_ids: pa.Array
    terms: pa.Array
    words: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_size: int) -> _BenchmarkWindows:
        words = split_words(items["text"].combine_chunks(), NOT_PUNCTUATION)
        encoded = words.strings().dictionary_encode()
        n_words = np.diff(words.bounds)
        n_windows = np.maximum(n_words - window_size + 1, np.minimum(n_words, 1))
        item_idx = row_numbers(lengths_to_bounds(n_windows))
        positions = concat_ranges(words.bounds[:-1], n_windows)[:, None] + np.arange(
            window_size
        )
        positions[positions >= words.bounds[item_idx + 1, None]] = -1
        windows = np.append(encoded.indices.to_numpy(), _NO_TERM)[positions]
        distinct = np.unique(
            np.column_stack([item_idx, windows]).astype(np.int32), axis=0
        )
        item_ids = items["item_id"].combine_chunks()
        return cls(item_ids, encoded.dictionary, distinct[:, 1:], distinct[:, 0])


class _Segment:
    """A decoded index row. Word positions are numbered continuously across its documents."""

    def __init__(self, row: pa.StructScalar) -> None:
        self.documents = row["documents"].values
        self.bounds = lengths_to_bounds(row["n_words"].values.to_numpy())
        term_bytes = np.frombuffer(row["terms"].as_py(), np.uint8)
        self.terms = binary_array(
            term_bytes, lengths_to_bounds(unpack(row["term_lengths"].as_py()))
        )
        self.frequencies = unpack(row["frequencies"].as_py())
        self.firsts = lengths_to_bounds(self.frequencies)[:-1]
        gaps = unpack(row["gaps"].as_py())
        first_postings = (
            np.arange(len(self.terms)) * _STRIDE + gaps[self.firsts].cumsum()
        )
        gap_sums = gaps.cumsum()
        postings = gap_sums + np.repeat(
            first_postings - gap_sums[self.firsts], self.frequencies
        )
        # Searches that run past either end hit this sentinel, which belongs to no posting list.
        self.postings = np.append(postings, (len(self.terms) + 1) * _STRIDE)

    def search(self, windows: _BenchmarkWindows, slop: int) -> Iterator[list]:
        """Yield matches as lists of columns, processing candidates in size-limited batches."""
        missing_id = len(self.terms)
        local_ids = (
            pc.index_in(windows.terms, self.terms).fill_null(missing_id).to_numpy()
        )
        terms = np.append(local_ids, _NO_TERM)[windows.words]
        has_all_terms = (terms != missing_id).all(axis=1)
        terms = terms[has_all_terms]
        items = windows.items[has_all_terms]
        frequencies = np.append(self.frequencies, _STRIDE)[terms]
        rarest_first = np.argsort(frequencies, axis=1, kind="stable")
        for chunk in chunk_slices(
            frequencies.min(axis=1), _CANDIDATE_BATCH_SIZE // (slop + 1)
        ):
            window_idx, start = self._intersect(terms[chunk], rarest_first[chunk], slop)
            is_match, start, end = self._confirm(terms[chunk][window_idx], start, slop)
            if is_match.any():
                item_idx = items[chunk][window_idx[is_match]]
                doc_idx, item_idx, start, end = self._passages(
                    item_idx, start[is_match], end[is_match]
                )
                yield [
                    self.documents.take(doc_idx),
                    windows.item_ids.take(item_idx),
                    start,
                    end,
                ]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after its position, or the segment end."""
        postings = self.postings[
            np.searchsorted(self.postings, terms * _STRIDE + positions)
        ]
        return np.minimum(postings - terms * _STRIDE, self.bounds[-1])

    def _previous(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence before its position, assuming that one exists."""
        postings = self.postings[
            np.searchsorted(self.postings, terms * _STRIDE + positions) - 1
        ]
        return np.clip(postings - terms * _STRIDE, 0, self.bounds[-1])

    def _intersect(
        self, terms: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate windows and starts where each term is within ``slop`` of its offset."""
        rarest_terms = terms[np.arange(len(terms)), rarest_first[:, 0]]
        counts = self.frequencies[rarest_terms]
        window_idx = row_numbers(lengths_to_bounds(counts))
        positions = self.postings[concat_ranges(self.firsts[rarest_terms], counts)] & (
            _STRIDE - 1
        )
        start = positions - rarest_first[window_idx, 0]
        for offsets in rarest_first.T[1:]:
            term = terms[window_idx, offsets[window_idx]]
            expected_pos = start + offsets[window_idx]
            within_slop = (term == _NO_TERM) | (
                self._next(term, expected_pos - slop) <= expected_pos + slop
            )
            window_idx = window_idx[within_slop]
            start = start[within_slop]
        # Extra words before the rarest term can shift the start back by up to ``slop`` positions.
        starts = np.maximum(start[:, None] - np.arange(slop + 1), 0)
        return np.repeat(window_idx, slop + 1), starts.ravel()

    def _confirm(
        self, terms: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Check that the terms occur in order from each start. Return a mask and minimal spans."""
        end = start
        for term in terms.T:
            end = np.where(term == _NO_TERM, end, self._next(term, end) + 1)
        start = end
        for term in terms.T[::-1]:
            start = np.where(term == _NO_TERM, start, self._previous(term, start))
        document_end = self.bounds.take(
            np.searchsorted(self.bounds, start, "right"), mode="clip"
        )
        within_slop = end - start <= (terms != _NO_TERM).sum(axis=1) + slop
        return within_slop & (end <= document_end), start, end

    def _passages(
        self, item_idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple:
        """Merge each item's overlapping spans and convert them to document-relative positions."""
        order = np.lexsort([start, item_idx])
        item_idx = item_idx[order].astype(np.int64)
        start = start[order]
        max_end = np.maximum.accumulate(item_idx * _STRIDE + end[order])
        is_first = np.append(True, (item_idx * _STRIDE + start)[1:] >= max_end[:-1])
        item_idx = item_idx[is_first]
        start = start[is_first]
        end = max_end[np.roll(is_first, -1)] & (_STRIDE - 1)
        doc_idx = np.searchsorted(self.bounds, start, "right") - 1
        return (
            doc_idx,
            item_idx,
            start - self.bounds[doc_idx],
            end - self.bounds[doc_idx],
        )


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find document passages that contain ``window`` consecutive words of a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item shorter than ``window`` is
    treated as a single window, and an item with no words never matches. ``slop`` is the maximum
    number of extra words allowed within a window. Returns ``document`` (id and text hash),
    ``item_id`` as a string, and the zero-based word positions ``start`` (inclusive) and ``end``
    (exclusive). Passages may overlap or be duplicated.

    The benchmark is sent to the executors in blocks of about ``block_bytes``, and each block
    requires one scan of the index.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    n_blocks = max(1, math.ceil(total_bytes / block_bytes))
    path = f"{create_scratch_folder(index.sparkSession, 'matches')}/rows"
    for block in range(n_blocks):
        block_items = items.filter(pmod(xxhash64("item_id", "text"), n_blocks) == block)
        _search_index(
            index, _BenchmarkWindows.of(block_items.toArrow(), window), slop
        ).write.mode("append").parquet(path)
    return index.sparkSession.read.schema(_MATCHES_SCHEMA).parquet(path)


def _search_index(index: DataFrame, windows: _BenchmarkWindows, slop: int) -> DataFrame:
    schema = arrow_schema(_MATCHES_SCHEMA)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                for columns in _Segment(row).search(windows, slop):
                    yield record_batch(columns, schema)

    return index.mapInArrow(search_partition, _MATCHES_SCHEMA)


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        n_new_words = max_end - greatest(acc["reach"], span["start"])
        return struct(
            max_end.alias("reach"), (acc["words"] + n_new_words).alias("words")
        )

    zero = lit(0).cast("long")
    initial = struct(zero.alias("reach"), zero.alias("words"))
    return aggregate(sort_array(spans), initial, merge_span)["words"]


def summarize_contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and matched ``item_ids`` for each indexed document.

    ``n_hit`` is the number of words covered by any matched passage. ``item_ids`` is deduplicated
    and sorted as strings. Items with a null id count towards ``n_hit`` but are not listed.
    """
    hits = matches.groupBy("document").agg(
        _count_covered_words(collect_set(struct("start", "end"))).alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    indexed_docs = index.select(inline(arrays_zip("documents", "n_words"))).toDF(
        "document", "n_words"
    )
    return lookup_join(
        indexed_docs, materialize(hits, "hits"), "document", "left"
    ).select(
        "document.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, matches: DataFrame, *, text_col: str = "text"
) -> DataFrame:
    """Return the documents with no benchmark matches, preserving all columns."""
    contaminated_keys = materialize(
        matches.select("document").distinct(), "contaminated"
    )
    return exclude_documents(docs, contaminated_keys, text_col)
