from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from wakeline.llm import language, queries


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return with_conflicting_columns(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )


@pytest.fixture(scope="module")
def model(docs):
    return language.train(docs)


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out_df = (
        queries.predicted_languages(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy, confidence = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert accuracy > 0.98
    assert abs(confidence - accuracy) < 0.03


def test_held_out_labels_and_texts_do_not_leak_into_training(
    spark, docs, sample_dir, tmp_path
):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    corrupted_columns = {
        name: F.when(is_held_out, "zzz").otherwise(F.col(name))
        for name in ("lang", "text")
    }
    docs.withColumns(corrupted_columns).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    before_df, after_df = (
        queries.predicted_languages(spark, str(data_dir))
        for data_dir in (sample_dir, tmp_path)
    )
    assert sorted(before_df.filter("NOT held_out").collect()) == sorted(
        after_df.filter("NOT held_out").collect()
    )


def test_stronger_l1_penalty_yields_sparser_weights(docs, model):
    sparse_model = language.train(docs, language.TrainingConfig(l1=0.1))
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_save_and_load_preserve_predictions_even_for_empty_model(
    spark, docs, model, tmp_path
):
    for name, trained_model in (
        ("full", model),
        ("empty", language.train(docs.limit(0))),
    ):
        trained_model.save(spark, str(tmp_path / name))
        loaded_model = language.LanguageModel.load(spark, str(tmp_path / name))
        assert (
            language.identify_languages(docs, loaded_model).collect()
            == language.identify_languages(docs, trained_model).collect()
        )


def test_edge_case_texts_get_known_or_undetermined_language(spark, model):
    rows = [*make_edge_case_rows(), (1, "123 ... 456"), (2, "語")]
    predictions = language.identify_languages(
        create_documents_df(spark, rows), model
    ).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(predictions, rows):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_count_ngrams_does_not_truncate_long_texts():
    text = "ab" * 300_000 + "xyz"
    padded = f" {text} "
    ngram_counts = Counter(
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    )
    assert sorted(language.count_ngrams(text)[1]) == sorted(ngram_counts.values())


@pytest.mark.parametrize("lang", [None, "xx"])
def test_training_on_edge_case_rows_with_one_language_or_no_labels(spark, lang):
    edge_case_df = create_documents_df(spark, make_edge_case_rows()).withColumn(
        "lang", F.lit(lang).cast("string")
    )
    trained_model = language.train(edge_case_df)
    assert {
        row.lang_pred
        for row in language.identify_languages(edge_case_df, trained_model).collect()
    } == {"und", lang or "und"}
    assert (
        language.filter_by_language_score(edge_case_df, trained_model).collect()
        == edge_case_df.filter(language.has_letter()).collect()
    )


def test_empty_input_returns_no_predictions(docs):
    assert (
        language.identify_languages(
            docs.limit(0), language.train(docs.limit(0))
        ).collect()
        == []
    )
