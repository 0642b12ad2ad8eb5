"""Test the language and quality classifiers on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.compare import collect_sorted_rows
from tests.llm.made_up import SYLLABLES, collect_by_doc_id, documents, generate_text
from tracecost.llm import queries
from tracecost.llm.additive import BoostingConfig
from tracecost.llm.language import fit_language_model, identify_language
from tracecost.llm.quality_classifier import (
    FEATURES,
    fit_quality_model,
    lookup_tables,
    score_quality,
    with_features,
)
from tracecost.sources.frames import create_broadcastable_df


@pytest.fixture(scope="module")
def labelled(spark):
    sizes = {"north": 400, "south": 60, "east": 20}
    rows = [
        {"text": generate_text(n, 80, lang), "lang": lang}
        for lang in sizes
        for n in range(sizes[lang])
    ]
    invalid_rows = [
        {"text": generate_text(0, 80, "east")},
        {"lang": "ghost"},
        {"text": "12", "lang": "ghost"},
    ]
    return create_broadcastable_df(
        spark, rows + invalid_rows + rows[:1] * 300, "text string, lang string"
    )


@pytest.fixture(scope="module")
def language_model(labelled):
    return fit_language_model(labelled, max_rows=600)


def test_identifies_language_from_full_text(spark, language_model):
    mostly_south = (
        generate_text("head", 300) + " " + generate_text("rest", 200_000, "south")
    )
    texts = [
        *(generate_text("new", 20, lang).upper() for lang in SYLLABLES),
        mostly_south,
    ]
    actual = collect_by_doc_id(
        identify_language(documents(spark, texts), language_model),
        "lang_pred",
        "rejected",
    )
    assert actual == [(lang, False) for lang in (*SYLLABLES, "south")]


def test_rejects_texts_without_letters_or_in_unseen_script(spark, language_model):
    texts = [None, "", "12 + 3 = 15!", "これは未知の文字です"]
    predictions_df = identify_language(documents(spark, texts), language_model)
    *no_letter_rows, (language, score, rejected) = collect_by_doc_id(
        predictions_df, "lang_pred", "score", "rejected"
    )
    assert no_letter_rows == [("und", 0, True)] * 3
    assert language in SYLLABLES and score < 0.5 and rejected


def test_scores_are_calibrated_under_label_noise(spark):
    # Synthetic label noise: 25% of the labels are flipped to the other language.
    rows = [
        {
            "text": generate_text(n, 80, ("north", "south")[n % 2]),
            "lang": "ab"[(n + (n % 8 < 2)) % 2],
        }
        for n in range(1_500)
    ]
    model = fit_language_model(
        create_broadcastable_df(spark, rows, "text string, lang string")
    )
    held_out_df = documents(spark, [generate_text(-n, 80) for n in range(1, 100)])
    assert np.mean(
        collect_by_doc_id(identify_language(held_out_df, model), "score")
    ) == pytest.approx(0.75, abs=0.08)


def test_language_model_is_independent_of_row_order_and_partitioning(
    labelled, language_model
):
    refitted_model = fit_language_model(
        labelled.orderBy("text").repartition(5), max_rows=600
    )
    assert refitted_model.languages == ("east", "north", "south")
    assert np.array_equal(refitted_model.bucket_logits, language_model.bucket_logits)


def test_language_is_undetermined_without_training_labels(spark, labelled):
    model = fit_language_model(labelled.filter("lang IS NULL"))
    assert collect_by_doc_id(
        identify_language(documents(spark, ["word"]), model), "lang_pred"
    ) == ["und"]


def test_held_out_language_accuracy_on_sample_data(spark, sample_dir):
    held_out_df = queries.document_languages(spark, sample_dir).filter("held_out")
    joined_df = held_out_df.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    row_count, accuracy, rejection_rate = joined_df.selectExpr(
        "count(*)", "avg(INT(lang = lang_pred))", "avg(INT(rejected))"
    ).first()
    assert row_count > 150 and accuracy > 0.98 and rejection_rate < 0.02


def test_learning_feature_interaction_requires_pairwise_terms():
    features = np.random.default_rng(0).normal(size=(6_000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def accuracy(model) -> float:
        return np.mean((model.probabilities(features[4_000:]) > 0.5) == labels[4_000:])

    main_effects_model, pairwise_model = (
        BoostingConfig(pairs=n).fit(features[:4_000], labels[:4_000]) for n in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy(main_effects_model) < 0.6 and accuracy(pairwise_model) > 0.95


def test_features_match_hand_computed_values(spark):
    null_features, text_features = collect_by_doc_id(
        with_features(documents(spark, [None, "Go go 42!\nsame #\nsame #"])), "features"
    )
    assert null_features == [0] * len(FEATURES)
    char_ratios = [11 / 23, 1 / 23, 2 / 23, 6 / 23, 0, 1 / 23, 2 / 23]
    assert text_features == pytest.approx(
        [*char_ratios, 7, 17 / 7, 5 / 7, 3 / 7, 1 / 7, 0, 7 / 3, 1 / 3]
    )


def test_quality_score_matches_summed_lookup_table_log_odds(spark):
    texts = [
        generate_text(n, 60).replace(" ", " | " if n % 3 == 0 else " ")
        for n in range(90)
    ]
    rows = [{"doc_id": n, "quality": int(n % 3 > 0)} for n in range(60)]
    invalid_rows = [
        {"doc_id": 1},
        {"quality": 0},
        {"doc_id": 2, "quality": 7},
        {"doc_id": 999, "quality": 1},
    ]
    features_df = with_features(documents(spark, texts))
    model = fit_quality_model(
        features_df,
        create_broadcastable_df(
            spark, rows * 2 + invalid_rows, "doc_id long, quality int"
        ),
    )
    scored_rows = collect_by_doc_id(
        score_quality(features_df, model), "features", "score"
    )
    assert [score > 0.5 for _, score in scored_rows[60:]] == [
        n % 3 > 0 for n in range(60, 90)
    ]

    feature_values = dict(zip(FEATURES, scored_rows[-1][0]))
    score = scored_rows[-1][1]
    log_odds = sum(
        row.log_odds
        for row in lookup_tables(spark, model).collect()
        if all(
            lower < feature_values[name] <= upper
            for name, lower, upper in zip(row.features, row.above, row.up_to)
        )
    )
    assert score == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    scores_df = queries.quality_scores(spark, sample_dir)
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    recall_df = held_out_df.groupBy("quality").agg(
        expr("avg(INT(predicted = quality)) > 0.9")
    )
    assert collect_sorted_rows(recall_df) == [(0, True), (1, True)]

    flipped_label = expr("IF(crc32(STRING(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_by_doc_id(
        queries.quality_scores(spark, str(tmp_path)), "score"
    ) == collect_by_doc_id(scores_df, "score")
