"""Corpus pipeline: language ID, deduplication, decontamination, secret redaction, tokenization.

Each stage takes a Spark session, the previous stage's output, and the data directory. Its result
is written to Parquet and read back, so losing an executor never recomputes an earlier stage.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from tracecost.llm import bpe
from tracecost.llm.decontamination import drop_contaminated, find_matches, write_index
from tracecost.llm.language import fit_language_model, identify_language
from tracecost.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tracecost.llm.queries import BYTE_LEVEL_RANKS, read_table, tokenizer_file
from tracecost.llm.secret_scan import redact_secrets
from tracecost.session import build_session
from tracecost.sources.storage import create_scratch_folder


def _pack_rows_as_struct(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct next to ``text`` to avoid collisions with operator columns."""
    return docs.select(struct("*").alias("row"), "text")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or have no confident language prediction.

    The model is trained on the input's ``lang`` column. If there is no labelled text to train on,
    only documents without letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return (
        identify_language(_pack_rows_as_struct(docs), model)
        .filter("NOT rejected")
        .select("row.*")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs, find_near_duplicates(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with an item in the ``benchmark`` table."""
    index = write_index(docs, f"{create_scratch_folder(spark, 'index')}/segments")
    return drop_contaminated(
        docs, find_matches(index, read_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and update ``n_chars``. Rows without secrets are unchanged."""
    redacted_row = col("row").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length("redacted").cast("long")
        )
    row = when(col("redacted").isNull(), col("row")).otherwise(redacted_row)
    return (
        redact_secrets(_pack_rows_as_struct(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text)."""
    vocabulary = bpe.Vocabulary.load(tokenizer_file(BYTE_LEVEL_RANKS))
    packed_df = _pack_rows_as_struct(docs.drop("token_ids", "n_tokens", "round_trips"))
    return bpe.round_trip(packed_df, vocabulary).select(
        "row.*",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to a new subdirectory of ``output_dir`` (default: shared scratch space).
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets one new Parquet folder for each stage")
    arguments = parser.parse_args()
    encoded = run(build_session(), arguments.data_dir, arguments.output_dir)
    print(f"{encoded.count()} documents kept")
