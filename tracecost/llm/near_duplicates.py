"""Near-duplicate detection with Order MinHash, verified by banded alignment.

Each text is represented as a sequence of word shingles. Two texts match if their edit similarity
(1 - edit distance / longer length) meets the threshold. A duplicate class is a connected component
of the match graph.

1. Deduplicate identical texts.
2. Bucket the texts by LSH signature (Marçais et al., "Locality-sensitive hashing for the edit
   distance", 2019).
3. Rebucket texts in oversized buckets, which boilerplate causes, by their rarest shingles (prefix
   filtering). This provably keeps every similar pair together while separating texts that share
   only boilerplate.
4. Align each bucket member with the bucket's center, then compare only the members that are still
   in different components. No match is lost and bucket sizes are not capped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sha1,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from tracecost.llm.alignment import within_edit_distance
from tracecost.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    byte_view,
    list_array,
    mix64,
    row_numbers,
)
from tracecost.llm.blocks import annotate, document_key, map_blocks, sanitize_text
from tracecost.llm.components import connected_components
from tracecost.llm.joins import lookup_join, select_one_row_per_key, exclude_documents
from tracecost.llm.words import count_prior_occurrences, shingles, split_words
from tracecost.sources.storage import materialize

_SKETCH_BLOCK_BYTES = 1 << 18
_DOCUMENTS_PER_TASK = 5_000
# Floating-point tolerance, so a product such as 0.2 * 15 does not fall just below an integer.
_EPSILON = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Each of the ``signatures`` combines the ``picks`` smallest shingles under one hash function, in
    text order. With the defaults, the false negative rate for a pair exactly at the threshold is
    about 1 in 70,000. Buckets with more than ``crowd`` texts are rebucketed, which affects only
    performance.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    signatures: int = 32
    picks: int = 3
    crowd: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    def sketch(self, texts: pa.Array) -> list[pa.Array]:
        """Compute the signatures of each text. A text without words gets an empty list."""
        hashes, bounds = self.labelled_shingles(_encode_words(texts))
        has_words = np.diff(bounds) > 0
        starts = bounds[:-1][has_words]
        lengths = np.diff(bounds)[has_words]
        text_indices = row_numbers(lengths_to_bounds(lengths))
        sentinel = np.iinfo(np.uint64).max
        signatures = np.empty((len(starts), self.signatures), np.uint64)
        for i, seed in enumerate(mix64(np.arange(self.signatures)) | np.uint64(1)):
            ranks = hashes * seed
            pick_positions = np.empty((self.picks, len(starts)), np.intp)
            for positions in pick_positions:
                min_indices = np.flatnonzero(
                    ranks == np.minimum.reduceat(ranks, starts).repeat(lengths)
                )
                positions[text_indices[min_indices]], ranks[min_indices] = (
                    min_indices,
                    sentinel,
                )
            signature = np.full(len(starts), seed)
            for positions in np.sort(pick_positions, axis=0):
                signature = mix64(signature + hashes[positions])
            signatures[:, i] = signature
        return [
            list_array(
                signatures.view(np.int64).ravel(),
                lengths_to_bounds(has_words * self.signatures),
            )
        ]

    def shingles(self, codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = byte_view(codes)
        return shingles(mix64(data.view("<u4")), bounds // 4, self.shingle_words)

    def labelled_shingles(self, codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes, made unique per text by their occurrence index, and bounds."""
        hashes, bounds = self.shingles(codes)
        return (
            mix64(hashes + count_prior_occurrences(hashes, bounds).view(np.uint64)),
            bounds,
        )

    def most_edits(self, length):
        """Return the unrounded maximum edit distance for ``length``, a number or a Column."""
        return (1 - self.min_similarity) * length + _EPSILON

    def are_similar(self, left_codes: bytes, right_codes: bytes) -> bool:
        hashes, bounds = self.shingles(pa.array([left_codes, right_codes]))
        left, right = (part.tolist() for part in np.split(hashes, bounds[1:2]))
        return within_edit_distance(
            left, right, int(self.most_edits(max(len(left), len(right))))
        )


def _encode_words(texts: pa.Array) -> pa.Array:
    """Encode each text as a sequence of 4-byte word hashes."""
    words = split_words(texts)
    return binary_array(words.hashes().astype("<u4"), 4 * words.bounds)


def find_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash(), *, text_col: str = "text"
) -> DataFrame:
    """Assign each row to a duplicate class.

    Returns ``doc_id``, the ``document`` key, ``class_id``, ``class_size`` and ``kept``.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the
    shingle size forms a single shingle. Texts without words match only if identical, with null
    treated as empty. The document with the smallest id (nulls last) is kept, and its id becomes
    the ``class_id``.
    """
    keyed_docs = docs.select(
        document_key(text_col).alias("document"), sanitize_text(text_col).alias("text")
    )
    sketches = annotate(
        keyed_docs, "text", "signatures array<long>", method.sketch, _SKETCH_BLOCK_BYTES
    )
    sketches = sketches.select(
        "document", unhex(sha1("text")).alias("digest"), "signatures"
    )
    sketches = materialize(sketches, "sketches")
    search = _DuplicateSearch(
        method, n_tasks=sketches.count() // _DOCUMENTS_PER_TASK + 1
    )
    texts = search.distinct_texts(sketches)
    members = search.shared_buckets(texts)
    candidates = search.suspects(keyed_docs, texts, members)
    small_buckets = members.filter(col("size") <= method.crowd).select(
        "bucket", "node", lit(0.0)
    )
    components = search.link(
        search.by_rarest_shingles(candidates).union(small_buckets), candidates
    )
    return search.label(sketches, texts, components)


def drop_near_duplicates(
    docs: DataFrame, classes: DataFrame, *, text_col: str = "text"
) -> DataFrame:
    """Keep one row per class, with all its columns, even if that row is itself duplicated."""
    duplicates = classes.filter("class_size > 1").groupBy("document", "kept").count()
    duplicates = materialize(duplicates.filter("NOT kept OR count > 1"), "duplicates")
    remaining_docs = exclude_documents(docs, duplicates.select("document"), text_col)
    repeated_keys = duplicates.filter("kept").select("document")
    if repeated_keys.isEmpty():
        return remaining_docs
    return remaining_docs.union(select_one_row_per_key(docs, repeated_keys, text_col))


@dataclass(frozen=True)
class _DuplicateSearch:
    """The stages that turn sketches into duplicate classes.

    Intermediate tables are narrow, so each is coalesced to a few partitions before it is written.
    """

    method: OrderMinHash
    n_tasks: int

    def distinct_texts(self, sketches: DataFrame) -> DataFrame:
        """Return each distinct text's first ``document``, ``copies`` count and ``node`` id."""
        texts = sketches.groupBy("digest").agg(
            _first_document().alias("document"),
            count("*").alias("copies"),
            first("signatures").alias("signatures"),
        )
        return self._store(
            texts.withColumn("node", monotonically_increasing_id()), "texts"
        )

    def shared_buckets(self, texts: DataFrame) -> DataFrame:
        """Return ``bucket``, ``node`` and bucket ``size`` for signatures shared between texts."""
        members = texts.select(explode("signatures").alias("bucket"), "node")
        sizes = (
            members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
        )
        sizes = self._store(sizes, "bucket-sizes")
        return self._store(
            lookup_join(members, sizes, "bucket", counts=sizes), "buckets"
        )

    def suspects(
        self, keyed_docs: DataFrame, texts: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Return the word ``codes`` of each candidate, i.e. each ``node`` in a shared bucket.

        ``crowded`` is true if any of the node's buckets is oversized.
        """
        nodes = members.groupBy("node").agg(
            (F.max("size") > self.method.crowd).alias("crowded")
        )
        candidate_keys = texts.select("node", "document", "copies").join(nodes, "node")
        candidate_keys = self._store(candidate_keys, "wanted")
        candidate_docs = lookup_join(
            keyed_docs,
            candidate_keys,
            "document",
            counts=candidate_keys.select("document", "copies"),
        )
        encoded = annotate(
            candidate_docs, "text", "codes binary", lambda batch: [_encode_words(batch)]
        )
        deduplicated = encoded.select("node", "crowded", "codes").dropDuplicates(
            ["node"]
        )
        return self._store(deduplicated, "suspects")

    def by_rarest_shingles(self, candidates: DataFrame) -> DataFrame:
        """Rebucket texts from oversized buckets by prefix filtering, and score their centrality.

        If a text allows k edits, at most k of its shingles are missing from any similar text. Under
        a global shingle ordering, two similar texts therefore share one of their first k + 1
        shingles. Shingles are ordered rarest first, and those unique to one text need no bucket.
        """
        method = self.method

        def explode_shingles(batch: pa.RecordBatch) -> tuple:
            hashes, bounds = method.labelled_shingles(batch["text"])
            text_indices = row_numbers(bounds)
            return (
                batch["node"].take(text_indices),
                np.diff(bounds)[text_indices],
                hashes.view(np.int64),
            )

        texts_to_rebucket = candidates.filter("crowded").select(
            "node", col("codes").alias("text")
        )
        node_shingles = map_blocks(
            texts_to_rebucket, "node long, length long, bucket long", explode_shingles
        )
        shared_shingles = (
            node_shingles.groupBy("bucket")
            .agg(count("*").alias("texts"))
            .filter("texts > 1")
        )
        shared_shingles = self._store(shared_shingles, "shared-shingles")
        shingles_by_text = (
            lookup_join(
                node_shingles, shared_shingles, "bucket", counts=shared_shingles
            )
            .groupBy("node", "length")
            .agg(
                sort_array(collect_list(struct("texts", "bucket"))).alias("shared"),
                (F.sum("texts") / col("length")).alias("centrality"),
            )
        )
        n_unshared = col("length") - size("shared")
        prefix_length = greatest(
            floor(method.most_edits(col("length"))) + 1 - n_unshared, lit(0)
        )
        prefix = F.slice("shared.bucket", 1, prefix_length.cast("int"))
        return shingles_by_text.select(
            explode(prefix).alias("bucket"), "node", "centrality"
        )

    def link(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the same connected components as an all-pairs comparison within each bucket."""
        members = self._store(members, "members")
        centres = members.groupBy("bucket").agg(
            max_by("node", struct("centrality", -col("node"))).alias("centre"),
            count("*").alias("size"),
            bit_xor(xxhash64("node")).alias("membership"),
        )
        centres = centres.filter("size > 1").dropDuplicates(["centre", "membership"])
        centres = self._store(centres.drop("membership"), "centres")
        members = lookup_join(
            members, centres, "bucket", counts=centres.select("bucket", "size")
        )
        non_centres = members.filter("node != centre").select(
            "bucket", "node", "centre"
        )
        non_centres = self._store(non_centres, "others")

        components = connected_components(
            self.verified(non_centres.drop("bucket"), candidates)
        )
        extra_edges = self.verified(
            self._unsettled_pairs(non_centres, components), candidates
        )
        return (
            components
            if extra_edges.isEmpty()
            else connected_components(components.union(extra_edges))
        )

    def verified(self, pairs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the distinct node pairs whose texts meet the similarity threshold."""
        method = self.method

        @arrow_udf("boolean")
        def is_similar(left_codes: pa.Array, right_codes: pa.Array) -> pa.Array:
            results = [
                method.are_similar(a.as_py(), b.as_py())
                for a, b in zip(left_codes, right_codes)
            ]
            return pa.array(results, pa.bool_())

        pairs = self._store(pairs.toDF("a", "b").distinct(), "candidates")
        # Pairs are tiny but expensive to verify, so partitioning by file size gives too few tasks.
        pairs_with_codes = pairs.repartition(self.n_tasks)
        for side in ("a", "b"):
            codes = candidates.select(
                col("node").alias(side), col("codes").alias(f"{side}_codes")
            )
            pairs_with_codes = lookup_join(
                pairs_with_codes, codes, side, counts=pairs.groupBy(side).count()
            )
        return self._store(
            pairs_with_codes.filter(is_similar("a_codes", "b_codes")).select("a", "b"),
            "links",
        )

    def label(
        self, sketches: DataFrame, texts: DataFrame, components: DataFrame
    ) -> DataFrame:
        texts = _with_component(texts.drop("signatures"), components)
        classes = texts.groupBy("component").agg(
            _first_document().alias("first"), F.sum("copies").alias("class_size")
        )
        classes = self._store(classes.filter("class_size > 1"), "classes")
        text_classes = lookup_join(
            texts, classes, "component", counts=classes.drop("first")
        )
        text_classes = self._store(
            text_classes.select("digest", "copies", "first", "class_size"), "grouped"
        )
        doc_digests = sketches.select("digest", "document")
        copy_counts = text_classes.select("digest", "copies")
        canonical_doc = coalesce("first", "document")
        return lookup_join(
            doc_digests, text_classes, "digest", "left", counts=copy_counts
        ).select(
            "document.doc_id",
            "document",
            canonical_doc["doc_id"].alias("class_id"),
            coalesce("class_size", lit(1)).alias("class_size"),
            (canonical_doc == col("document")).alias("kept"),
        )

    def _unsettled_pairs(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Pair members outside their bucket's largest component with those in its other ones."""
        members = _with_component(members.select("bucket", "node"), components)
        mixed_buckets = (
            members.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(
                max_by("component", "count").alias("largest"),
                count("*").alias("components"),
            )
            .filter("components > 1")
        )
        members = self._store(
            lookup_join(members, self._store(mixed_buckets, "mixed"), "bucket"),
            "unsettled",
        )
        minority_members = members.filter("component != largest").selectExpr(
            "bucket", "node AS stray", "component AS stray_component"
        )
        needs_comparison = "component = largest OR component < stray_component"
        return (
            lookup_join(members, minority_members, "bucket")
            .filter(needs_comparison)
            .select("node", "stray")
        )

    def _store(self, df: DataFrame, label: str) -> DataFrame:
        return materialize(df.coalesce(self.n_tasks), label)


def _first_document() -> Column:
    return min_by("document", struct(isnull("document.doc_id"), "document"))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(nodes, components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))
