"""The stages of the corpus pipeline, and every query, on planted cases and on odd tables."""

from functools import partial

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_text,
    write_corpus,
)
from tracecost.llm import queries
from tracecost.overlap import run_concurrently

QUERIES = {
    queries.document_languages: (
        "held_out boolean, lang_pred string, score double, rejected boolean"
    ),
    queries.bpe_round_trip: "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.page_texts: "url string, text string, n_chars bigint",
    queries.quality_ledger: (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, failure_bits bigint"
    ),
    queries.secret_spans: (
        "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    ),
    queries.near_duplicate_classes: "class_id bigint, kept boolean",
    queries.token_counts: "n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.language_model_scores: (
        "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    ),
    queries.quality_scores: "held_out boolean, score double, predicted int",
    queries.benchmark_overlap: (
        "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
}
# Names that the operators add or use along the way, and some that need quoting.
CONFLICTING_COLUMNS = """score Kept rejected held_out lang_pred token_ids decoded n_tokens n_words features
    secrets redacted row document node count key label layout site a.b `x""".split()


def make_document(doc_id, text, lang="north") -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "n_chars": len(text or "")}


def test_each_stage_removes_or_changes_just_its_own_cases(spark, tmp_path):
    clean = [
        make_document(n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(["north", "south"] * 20)
    ]
    leak = generate_text("benchmark", 30)
    planted = [
        make_document(100, "12345 67890"),
        make_document(101, None),
        make_document(102, clean[0]["text"]),
        make_document(103, clean[2]["text"] + " more"),
        make_document(104, f"{generate_text(104, 60)} {leak.upper()}"),
        # A made-up credential.
        make_document(105, f"{generate_text(105, 60)} password=hunter2hunter2 end"),
    ]
    folder = write_corpus(
        tmp_path, clean + planted, benchmark=[{"item_id": 1, "text": leak}]
    )
    final = corpus_pipeline.run(spark, folder, str(tmp_path / "out"))

    stages = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    survivors = [
        [doc_id for (doc_id,) in collect_sorted_rows(stage, "doc_id")]
        for stage in stages
    ]
    assert survivors == [
        [*range(40), *range(first, 106)] for first in (102, 104, 105, 105, 105)
    ]
    assert all(
        stage.dtypes == queries.read_table(spark, folder, "documents").dtypes
        for stage in stages[:-1]
    )
    texts = [
        *(row["text"] for row in clean),
        f"{generate_text(105, 60)} [REDACTED] end",
    ]
    assert collect_by_doc_id(final, "text", "n_chars", "round_trips") == [
        (t, len(t), True) for t in texts
    ]


@pytest.mark.parametrize("query", [queries.quality_ledger, queries.benchmark_overlap])
def test_a_query_equals_its_sql(spark, sample_dir, tmp_path, query):
    odd_dir = write_corpus(
        tmp_path,
        [make_document(n, text) for n, text in enumerate(EDGE_CASE_TEXTS)],
        benchmark=[
            {"item_id": n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )
    for folder in (sample_dir, odd_dir):
        expected = run_sql(queries.sql_definition(query.__name__), folder)
        assert_same_rows(query(spark, folder), expected)


@pytest.fixture(scope="module", params=["odd rows", "only nulls", "no rows"])
def odd_corpus(request, spark, tmp_path_factory) -> tuple[str, int]:
    """A data folder whose tables all have clashing columns, and how many rows they have."""
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n % 10, 60) for n in range(30))]
    rows = [(n if n % 7 else None, text) for n, text in enumerate(texts)] + [
        (1, "repeated")
    ] * 3
    rows = {"odd rows": rows, "only nulls": [(None, None)] * 2, "no rows": []}[
        request.param
    ]
    plain = write_corpus(
        tmp_path_factory.mktemp("plain"),
        documents=[make_document(n, text, n and "north") for n, text in rows],
        pages=[{"page_id": n, "url": text, "html": text} for n, text in rows],
        labels=[{"doc_id": n, "quality": n and n % 2} for n, _ in rows],
        benchmark=[{"item_id": n, "text": text} for n, text in rows[:5]],
    )
    folder = tmp_path_factory.mktemp("clashing")
    for name in ("documents", "pages", "labels", "benchmark"):
        table = queries.read_table(spark, plain, name).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))
        )
        table.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder), len(rows)


def test_every_query_gives_one_complete_row_for_each_row(spark, odd_corpus):
    folder, n_rows = odd_corpus

    def check(query, columns):
        result = query(spark, folder)
        assert ", ".join(map(" ".join, result.dtypes[1:])) == columns
        table = result.drop("doc_id", "page_id", "class_id", "url").toArrow()
        assert table.num_rows == table.drop_null().num_rows == n_rows, query.__name__

    run_concurrently(spark, *(partial(check, *case) for case in QUERIES.items()))


def test_every_stage_takes_odd_rows_and_keeps_other_columns(spark, odd_corpus):
    folder, _ = odd_corpus
    docs = queries.read_table(spark, folder, "documents")

    def check(stage):
        result = stage(spark, docs, folder).toArrow()
        added = (
            {
                "token_ids",
                "n_tokens",
                "round_trips",
            }
            if stage is corpus_pipeline.encode_tokens
            else set()
        )
        assert set(result.column_names) == {*docs.columns, *added}
        assert all(
            set(result[name].to_pylist()) <= {"own"}
            for name in set(CONFLICTING_COLUMNS) - added
        )

    run_concurrently(
        spark, *(partial(check, stage) for _, stage in corpus_pipeline.STAGES)
    )
