"""An interpretable quality classifier: an additive model over document-level text statistics.

Features are computed once and can be persisted, since training and scoring do not need the text.
`lookup_tables` shows the contribution of each feature and feature pair.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col, xxhash64

from tracecost.llm.additive import AdditiveModel, BoostingConfig
from tracecost.llm.arrays import list_array, row_numbers, row_sums
from tracecost.llm.blocks import annotate
from tracecost.llm.words import (
    map_characters,
    count_prior_occurrences,
    shingles,
    split_words,
)
from tracecost.sources.frames import create_broadcastable_df

_CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "exclamation",
    "symbol",
)
FEATURES = (
    *(f"{char_class}_share" for char_class in _CHARACTER_CLASSES),
    "words",
    "word_bytes",
    "short_word_share",
    "repeated_word_share",
    "stutter_share",
    "repeated_phrase_share",
    "line_words",
    "repeated_line_share",
)


def _classify_character(character: str) -> int:
    if character in ".,;:'\"()-":
        char_class = "punctuation"
    elif character in "!?":
        char_class = "exclamation"
    elif character.isspace():
        char_class = "space"
    elif character.isupper():
        char_class = "capital"
    else:
        category = unicodedata.category(character)[0]
        char_class = {"L": "letter", "M": "letter", "N": "digit"}.get(
            category, "symbol"
        )
    return _CHARACTER_CLASSES.index(char_class)


def _row_means(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return row_sums(values, bounds) / np.maximum(np.diff(bounds), 1)


def _extract_features(texts: pa.Array) -> np.ndarray:
    class_ids, bounds = map_characters(texts, _classify_character)
    features = {
        f"{name}_share": _row_means(class_ids == class_id, bounds)
        for class_id, name in enumerate(_CHARACTER_CLASSES)
    }
    words = split_words(texts)
    lines = split_words(texts, r"[^\n]")
    hashes = words.hashes()
    text_indices = row_numbers(words.bounds)
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    trigrams, trigram_bounds = shingles(hashes, words.bounds, 3)
    features |= {
        "words": np.diff(words.bounds),
        "word_bytes": _row_means(words.lengths, words.bounds),
        "short_word_share": _row_means(words.lengths <= 3, words.bounds),
        "repeated_word_share": _row_means(
            count_prior_occurrences(hashes, words.bounds) > 0, words.bounds
        ),
        "stutter_share": _row_means(repeats_previous, words.bounds),
        "repeated_phrase_share": _row_means(
            count_prior_occurrences(trigrams, trigram_bounds) > 0, trigram_bounds
        ),
        "line_words": np.diff(words.bounds) / np.maximum(np.diff(lines.bounds), 1),
        "repeated_line_share": _row_means(
            count_prior_occurrences(lines.hashes(), lines.bounds) > 0, lines.bounds
        ),
    }
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float32)


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES)).astype(float)


def with_features(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add a ``features`` array in `FEATURES` order. All values are 0 for null or empty text."""

    def featurize_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            list_array(
                _extract_features(texts).ravel(),
                np.arange(len(texts) + 1) * len(FEATURES),
            )
        ]

    return annotate(docs, text_col, "features array<float>", featurize_batch)


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    max_rows: int = 100_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit the model on up to ``max_rows`` labelled documents, sampled by a hash of ``doc_id``.

    Labels other than 0 and 1 and rows with a null id are ignored. Multiple labels for one id are
    averaged, and duplicate documents count once. With no labels, the model always predicts 0.5.
    """
    targets = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label_col).alias("target"))
    )
    sample = (
        features_df.select("doc_id", "features")
        .distinct()
        .join(targets, "doc_id")
        .orderBy(xxhash64("doc_id"), "features")
        .limit(max_rows)
        .toArrow()
    )
    return boosting.fit(
        _to_feature_matrix(sample["features"].combine_chunks()),
        sample["target"].to_numpy(),
    )


def score_quality(features_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability of label 1, predicted from the ``features`` column."""

    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    return features_df.withColumn("score", score("features"))


def lookup_tables(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Export the model as a DataFrame of log-odds contributions.

    A row applies when each of its features falls in the bin (``above``, ``up_to``].
    """
    records = [{"features": [], "above": [], "up_to": [], "log_odds": model.intercept}]
    for term in model.terms:
        bin_edges = [
            np.concatenate([[-np.inf], edges, [np.inf]]) for edges in term.edges
        ]
        records += [
            {
                "features": [FEATURES[feature] for feature in term.features],
                "above": [
                    feature_edges[i] for feature_edges, i in zip(bin_edges, bin_indices)
                ],
                "up_to": [
                    feature_edges[i + 1]
                    for feature_edges, i in zip(bin_edges, bin_indices)
                ],
                "log_odds": log_odds,
            }
            for bin_indices, log_odds in np.ndenumerate(term.table)
        ]
    schema = "features array<string>, above array<double>, up_to array<double>, log_odds double"
    return create_broadcastable_df(spark, records, schema)
