"""Queries that run each operator on full input tables, as functions of (spark, data_dir).

``data_dir`` contains ``documents``, ``pages``, ``labels`` and ``benchmark``, each stored as
``<name>.parquet``. One fold of the documents is excluded from model training and marked
``held_out`` for evaluation. Large outputs are hashed so that runs can be compared cheaply.
"""

from __future__ import annotations

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tracecost.llm import bpe, quality_rules
from tracecost.llm.decontamination import (
    summarize_contamination,
    find_matches,
    write_index,
)
from tracecost.llm.katz import fit_katz_model, score_texts
from tracecost.llm.language import fit_language_model, identify_language
from tracecost.llm.main_text import extract_main_text
from tracecost.llm.near_duplicates import find_near_duplicates
from tracecost.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    with_features,
)
from tracecost.llm.secret_scan import FIXED_KINDS, find_secrets
from tracecost.llm.token_counts import TokenCounter, count_tokens
from tracecost.sources.storage import materialize, create_scratch_folder

BYTE_LEVEL_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
MIN_GOOD_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def sql_definition(name: str) -> str:
    """Return the reference DuckDB SQL used to test a query. It assumes unique document ids."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether a document's id hashes to ``fold``. Always true for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(True))


def _digest(values: Column, separator: str) -> Column:
    return sha2(array_join(values.cast("array<string>"), separator), 256)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, calibrated probability and rejection flag."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(5, 0)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(tokenizer_file(BYTE_LEVEL_RANKS))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _digest(col("token_ids"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main measurements, failed rules and results under both policies."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = materialize(quality_rules.build_ledger(docs), "ledger")
    return quality_rules.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality_rules.BASE_POLICY.failures() != 0).alias("base_failed"),
        "kept",
        "failure_bits",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets as ``kind:start:end`` spans.

    The per-kind counts and the digest cover only `FIXED_KINDS`.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in FIXED_KINDS
        ),
        _digest(format_spans(filter_by_kind(*FIXED_KINDS)), ",").alias("base_sha256"),
        array_join(format_spans(col("secrets")), ",").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and whether it is kept."""
    classes = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id", "kept")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag context window overflow."""
    counter = TokenCounter.load(tokenizer_file(PIECE_MODEL))
    return count_tokens(read_table(spark, data_dir, "documents"), counter).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under Katz bigram and add-one unigram models."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(7, 2)
    )
    model = fit_katz_model(
        docs.filter("NOT held_out"), create_scratch_folder(spark, "katz")
    )
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.smoothing.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being labelled good, and its predicted label."""
    docs = read_table(spark, data_dir, "documents")
    features_df = materialize(
        with_features(docs).select("doc_id", "features"), "features"
    )
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(5, 0))
    return score_quality(features_df, fit_quality_model(features_df, labels)).select(
        "doc_id",
        _in_fold(5, 0).alias("held_out"),
        "score",
        (col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    docs = read_table(spark, data_dir, "documents")
    index = write_index(docs, f"{create_scratch_folder(spark, 'index')}/segments")
    matches = find_matches(index, read_table(spark, data_dir, "benchmark"))
    return summarize_contamination(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(col("item_ids"), ",").alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
