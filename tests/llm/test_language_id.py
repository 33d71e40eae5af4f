"""Test the language classifier on held-out documents."""

import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from shelfcast.llm.language_id import LanguageClassifier, LanguageSettings
from shelfcast.llm.queries import identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
)

LETTERS = {"aa": "abcdefghij", "bb": "efghijklmn", "cc": "абвгдежзик"}


def make_labelled_rows(seeds, n_words=40):
    languages = list(LETTERS)
    return [
        (
            seed,
            generate_text(seed, n_words, LETTERS[languages[seed % 3]]),
            languages[seed % 3],
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return LanguageClassifier.fit(
        make_documents(
            spark,
            [*make_labelled_rows(range(300)), (900, None, "aa"), (901, "abc", None)],
        )
    )


def test_predicts_language_of_unseen_texts_regardless_of_label(spark, classifier):
    rows = [
        *make_labelled_rows(range(1000, 1090), n_words=12),
        *make_labelled_rows([2000], n_words=300_000),
    ]
    predictions = collect_by_id(
        classifier.predict(make_documents(spark, rows).withColumn("lang", lit("cc")))
    )
    assert [predictions[doc_id]["lang_pred"] for doc_id, _, _ in rows] == [
        lang for _, _, lang in rows
    ]


def test_preserves_rows_and_marks_texts_without_letters_undetermined(spark, classifier):
    predictions = classifier.predict(
        make_documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    ).collect()
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS)
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] in LETTERS and 1 / 3 <= row["score"] <= 1
            if has_letter
            else row[-2:] == ("und", 0)
        )


def test_saved_classifier_round_trips_and_is_not_overwritten(
    spark, classifier, tmp_path
):
    path = str(tmp_path / "languages.arrow")
    docs_df = make_documents(spark, make_labelled_rows(range(1000, 1009), n_words=2))
    classifier.save(spark, path)
    with pytest.raises(FileExistsError):
        replace(classifier, temperature=9.0).save(spark, path)
    assert collect_by_id(
        LanguageClassifier.load(spark, path).predict(docs_df)
    ) == collect_by_id(classifier.predict(docs_df))


def test_fit_is_independent_of_partitioning(spark, classifier):
    refitted = LanguageClassifier.fit(
        make_documents(spark, make_labelled_rows(range(300))[::-1], n_partitions=7)
    )
    assert (
        np.array_equal(refitted.weights, classifier.weights)
        and refitted.temperature == classifier.temperature
    )


def test_stronger_l1_increases_sparsity_and_idf_ignores_sample_limit(spark, classifier):
    options = LanguageSettings(l1=0.2, rows_per_language=50)
    sparse_model = LanguageClassifier.fit(
        make_documents(spark, make_labelled_rows(range(300))), options
    )
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(classifier.weights) / 2
    )
    assert np.array_equal(sparse_model.idf, classifier.idf)


def test_temperature_scaling_calibrates_scores(spark):
    def make_noisy_documents(seeds):
        # Deliberately mislabel 20% of the rows.
        return make_documents(
            spark,
            [
                (doc_id, text, list(LETTERS)[(doc_id + (doc_id % 5 == 0)) % 3])
                for doc_id, text, _ in make_labelled_rows(seeds)
            ],
        )

    def compute_calibration_error(model):
        is_correct = (col("lang") == col("lang_pred")).cast("int")
        return abs(
            model.predict(make_noisy_documents(range(5000, 5300)))
            .agg(avg(col("score") - is_correct))
            .first()[0]
        )

    underfit_model = LanguageClassifier.fit(
        make_noisy_documents(range(1500)), LanguageSettings(alpha=0.002, n_epochs=1)
    )
    assert (
        compute_calibration_error(underfit_model)
        < 0.06
        < compute_calibration_error(replace(underfit_model, temperature=1.0))
    )


def test_handles_empty_input_and_rejects_too_many_languages(spark):
    empty_model = LanguageClassifier.fit(make_documents(spark, []))
    assert empty_model.predict(make_documents(spark, [(1, "abc")])).first()[-2:] == (
        "und",
        0,
    )
    assert empty_model.predict(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageClassifier.fit(
            make_documents(spark, make_labelled_rows(range(9))),
            LanguageSettings(max_languages=2),
        )


def test_query_is_accurate_on_held_out_documents(spark, larger_sample_dir):
    docs = collect_by_id(spark.read.parquet(f"{larger_sample_dir}/documents.parquet"))
    predictions = collect_by_id(identify_languages(spark, larger_sample_dir))
    held_out_ids = [doc_id for doc_id in docs if predictions[doc_id]["held_out"]]
    assert held_out_ids == [
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == docs[doc_id]["lang"]
                for doc_id in held_out_ids
            ]
        )
        > 0.97
    )
