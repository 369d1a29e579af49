import random

import pytest
from pyspark.sql import functions as F

from tablemirror.llm.language import identify_language, train_language_model
from tablemirror.llm.queries import predict_document_languages, read
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on an imbalanced corpus of two languages that share a few loanwords."""
    rng, rows = random.Random(7), []
    for doc_id, language in enumerate(["aa"] * 900 + ["bb"] * 100):
        words = [*prose(doc_id, 40, language).split(), *["okay", "hotel"] * 10]
        rows.append((doc_id, " ".join(rng.sample(words, len(words))), language))
    return train_language_model(documents(spark, rows), max_examples=200)


def test_held_out_accuracy(spark, given_export):
    predictions_df = predict_document_languages(spark, given_export).join(
        read(spark, given_export), "doc_id"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    accuracy, confidence = (
        predictions_df.filter("held_out").agg(F.avg(is_correct), F.avg("score")).first()
    )
    assert accuracy > 0.98
    assert confidence == pytest.approx(accuracy, abs=0.02)


def test_uses_full_text_and_rejects_low_confidence_predictions(spark, model):
    mixed_text = prose(1, 2_000, "aa") + " " + prose(2, 30_000, "bb")
    texts = [
        prose(-5_000, 20, "aa"),
        prose(-5_001, 20, "bb").upper(),
        mixed_text,
        "hotel",
    ]
    rows = sorted(
        identify_language(documents(spark, enumerate(texts)), model).collect()
    )
    assert [row.language for row in rows[:3]] == ["aa", "bb", "bb"]
    assert [row.rejected for row in rows] == [False, False, False, True]


def test_handles_edge_case_rows(odd_docs, model):
    rows = identify_language(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.language == "und"} == {1, 2, 3, 5, None}


def test_trains_on_edge_case_rows(odd_docs):
    monolingual_model = train_language_model(odd_docs.withColumn("lang", F.lit("aa")))
    result_df = (
        identify_language(odd_docs, monolingual_model)
        .select("language", "score")
        .distinct()
    )
    assert sorted(result_df.collect()) == [("aa", 1.0), ("und", 0.0)]


def test_handles_empty_input_and_unlabelled_training_data(odd_docs, no_docs, model):
    assert identify_language(no_docs, model).collect() == []
    for unlabelled_df in (no_docs, odd_docs):
        result_df = identify_language(odd_docs, train_language_model(unlabelled_df))
        assert result_df.drop("doc_id").distinct().collect() == [("und", 0.0, True)]
