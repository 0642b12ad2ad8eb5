"""Language identification with a linear softmax classifier over averaged hashed subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is
trained by stochastic gradient descent on a bounded sample. Its probabilities are calibrated on a
holdout split of that sample, so a probability threshold corresponds to an error rate.
"""

from __future__ import annotations

import dataclasses
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    substr,
    xxhash64,
)

from tracecost.llm.arrays import row_sums
from tracecost.llm.blocks import annotate, sanitize_text
from tracecost.llm.words import map_characters

UNDETERMINED = "und"

_BUCKET_BITS = 17
_DIMENSIONS = 16
_MAX_SUBWORD_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Include short passages so that training and calibration cover inputs with little signal.
_PASSAGE_CHARS = (6, 24, 96, 384)
_CALIBRATION_FOLDS = 5
_BLOCK_BYTES = 1 << 18


def _letter_code(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else 0


def _hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each subword length and start position, and the text bounds.

    A subword may include the boundary at either end of its word. Bucket 0 means no subword.
    """
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, texts, space, separator)
    codes, bounds = map_characters(padded, _letter_code)
    n_chars = len(codes)
    codes = np.append(codes, np.zeros(_MAX_SUBWORD_LENGTH, np.uint32))
    is_letter = [
        codes[offset : offset + n_chars] > 0 for offset in range(_MAX_SUBWORD_LENGTH)
    ]
    buckets = np.empty((_MAX_SUBWORD_LENGTH, n_chars), np.intp)
    hashes = np.ones(n_chars, np.uint32)
    for last in range(_MAX_SUBWORD_LENGTH):
        hashes = (
            hashes ^ (hashes >> 15) ^ codes[last : last + n_chars]
        ) * _HASH_MULTIPLIER
        in_word = (
            np.all(is_letter[1:last], axis=0)
            if last > 1
            else is_letter[0] | is_letter[last]
        )
        buckets[last] = ((hashes >> (32 - _BUCKET_BITS)) + 1) * in_word
    return buckets, bounds


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Its size depends on the number of languages, not the corpus.

    Averaging and the output layer are both linear, so ``bucket_logits`` stores each bucket's
    embedding premultiplied by that layer, with one row per language. Calibration scales the
    logits of a text with n subwords by ``sharpness * n / (n + half_evidence)``.
    """

    languages: tuple[str, ...]
    bucket_logits: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's uncalibrated logits and subword count."""
        buckets, bounds = _hash_subwords(texts)
        counts = row_sums(np.count_nonzero(buckets, axis=0), bounds)
        sums = [
            row_sums(row[buckets].sum(axis=0), bounds, float)
            for row in self.bucket_logits
        ]
        return np.transpose(sums) / np.maximum(counts, 1)[:, None], counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        scale = self.sharpness * counts / np.maximum(counts + self.half_evidence, 1)
        return _softmax(logits * scale[:, None])


def fit_language_model(
    labelled_df: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "lang",
    max_rows: int = 4_000,
    epochs: int = 4,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Fit a classifier on at most ``max_rows`` distinct labelled texts, balanced across languages.

    Each text contributes four passages at pseudorandom offsets, which also bounds the sample in
    bytes. Sampling uses a hash of the text, so it is independent of IDs, row order and
    partitioning. Rows with no label or no letters are ignored; if none remain, the model has no
    languages.
    """
    sample = _sample_passages(labelled_df, text_col, label_col, max_rows, seed)
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), str), return_inverse=True
    )
    # Hold out every fifth text per language, so that rare languages still have training data.
    is_holdout = np.zeros(len(labels), bool)
    for language in range(len(languages)):
        indices = np.flatnonzero(labels == language)
        is_holdout[indices[_CALIBRATION_FOLDS - 1 :: _CALIBRATION_FOLDS]] = True
    passages = sample["passages"].combine_chunks().flatten()
    labels, is_holdout = (
        np.repeat(values, len(_PASSAGE_CHARS)) for values in (labels, is_holdout)
    )

    examples = list(_iter_examples(passages.filter(~is_holdout), labels[~is_holdout]))
    bucket_logits = _train_sgd(examples, len(languages), epochs, learning_rate, seed)
    model = LanguageModel(tuple(languages.tolist()), bucket_logits)
    return (
        _calibrate(model, passages.filter(is_holdout), labels[is_holdout])
        if is_holdout.any()
        else model
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    min_score: float = 0.55,
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its calibrated ``score``, and a ``rejected`` flag.

    A text is rejected if its score is below ``min_score``. This includes scripts unseen in
    training, whose subwords carry no signal. If the text has no letters or the model has no
    languages, the prediction is ``und`` with score 0. Ties are broken by language name.
    """
    language_codes = np.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> tuple:
        best_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        if model.languages:
            logits, counts = model.logits(texts)
            probs = model.probabilities(logits, counts)
            best_idx = np.where(counts > 0, probs.argmax(axis=1), -1)
            score = np.where(counts > 0, probs.max(axis=1), 0.0)
        return language_codes[best_idx], score, (best_idx < 0) | (score < min_score)

    schema = "lang_pred string, score double, rejected boolean"
    return annotate(docs, text_col, schema, predict, _BLOCK_BYTES)


def _sample_passages(
    labelled_df: DataFrame, text_col: str, label_col: str, max_rows: int, seed: int
) -> pa.Table:
    df = labelled_df.select(
        col(label_col).cast("string").alias("label"),
        sanitize_text(text_col).alias("text"),
    ).filter(col("label").isNotNull())
    label_counts = df.groupBy("label").count()
    n_languages = label_counts.count()
    if n_languages > max_rows:
        raise ValueError(
            f"{max_rows} rows cannot cover {n_languages} languages; raise max_rows"
        )

    text_hash = xxhash64("text", lit(seed))
    uniform = shiftrightunsigned(text_hash, 11) / 2.0**53
    passages = [
        substr(
            "text",
            1
            + pmod(
                xxhash64(text_hash, size), greatest(length("text") - size + 1, lit(1))
            ),
            size,
        )
        for size in map(lit, _PASSAGE_CHARS)
    ]
    return (
        df.join(broadcast(label_counts), "label")
        .withColumn("place", uniform * col("count"))
        .filter(
            (col("place") < max_rows / max(n_languages, 1))
            & col("text").rlike(r"\p{L}")
        )
        .select("place", "label", array(*passages).alias("passages"))
        .distinct()
        .orderBy("place", "label")
        .limit(max_rows)
        .toArrow()
    )


def _iter_examples(passages: pa.Array, labels: np.ndarray) -> Iterator[tuple]:
    """Yield (distinct buckets, relative frequencies, label) for each passage that has a letter."""
    for offset in range(0, len(labels), 1_000):
        buckets, bounds = _hash_subwords(passages[offset : offset + 1_000])
        for label, start, end in zip(labels[offset:], bounds, bounds[1:]):
            passage_buckets = buckets[:, start:end]
            distinct_buckets, counts = np.unique(
                passage_buckets[passage_buckets > 0], return_counts=True
            )
            if len(distinct_buckets):
                yield distinct_buckets, (counts / counts.sum()).astype(
                    np.float32
                ), label


def _train_sgd(
    examples: list[tuple],
    n_languages: int,
    epochs: int,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Minimize cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    # Initialize embeddings to zero so that subwords unseen in training have no effect.
    embeddings = np.zeros((2**_BUCKET_BITS + 1, _DIMENSIONS), np.float32)
    output_weights = rng.normal(
        0, _DIMENSIONS**-0.5, (n_languages, _DIMENSIONS)
    ).astype(np.float32)
    example_order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(epochs)]
    )
    for step, example_idx in enumerate(example_order):
        buckets, frequencies, label = examples[example_idx]
        current_lr = learning_rate * (1 - step / len(example_order))
        vectors = embeddings[buckets]
        mean_embedding = frequencies @ vectors
        error = _softmax(output_weights @ mean_embedding)
        error[label] -= 1
        # Normalize so that the update to the mean embedding is independent of passage length.
        step_sizes = frequencies * (current_lr / (frequencies @ frequencies))
        embeddings[buckets] = vectors - np.outer(step_sizes, error @ output_weights)
        output_weights -= np.outer(current_lr / _DIMENSIONS * error, mean_embedding)
    return output_weights @ embeddings.T


def _calibrate(
    model: LanguageModel, passages: pa.Array, labels: np.ndarray
) -> LanguageModel:
    """Grid search for the logit scaling that minimizes log loss on the holdout passages."""
    logits, counts = model.logits(passages)

    def log_loss(candidate: LanguageModel) -> float:
        label_probs = candidate.probabilities(logits, counts)[
            np.arange(len(labels)), labels
        ]
        return -np.log(label_probs + 1e-12).sum()

    grid = itertools.product(np.geomspace(0.25, 32, 22), (0, 4, 16, 64, 256))
    candidates = (
        dataclasses.replace(model, sharpness=s, half_evidence=h) for s, h in grid
    )
    return min(candidates, key=log_loss)
