from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortforge.llm import queries
from cohortforge.llm.language_id import fit_language_model, identify_languages
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)

ALPHABETS = {"aa": "abcdefghijklm", "bb": "ghijklmnopqrs", "el": "αβγδεζηθικλ"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, random_text(doc_id, 3000, alphabet), lang)
        for doc_id in range(4)
        for lang, alphabet in ALPHABETS.items()
    ]
    return fit_language_model(
        documents(spark, [*rows, (8, None, "never written"), (9, "zzz", None)])
    )


def test_recovers_language_mixture_proportions(spark, model):
    aa_text = random_text(10, 700, ALPHABETS["aa"])
    bb_text = random_text(11, 300, ALPHABETS["bb"])
    texts = [
        f"{bb_text} {aa_text}",
        f"{aa_text} spoons",
        random_text(12, 3, ALPHABETS["el"]).upper(),
        f"{aa_text} {bb_text * 2000}",
    ]
    mixed_row, loanword_row, short_row, long_row = (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert dict(mixed_row.mixture) == pytest.approx({"aa": 0.7, "bb": 0.3}, abs=0.02)
    assert (mixed_row.lang_pred, mixed_row.score) == tuple(mixed_row.mixture[0])
    assert dict(loanword_row.mixture) == {"aa": 1.0}
    assert (short_row.lang_pred, long_row.lang_pred) == ("el", "bb")


def test_supports_any_number_of_languages_per_text(spark):
    alphabets = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "vwx"]
    trained_model = fit_language_model(
        documents(
            spark,
            [(1, random_text(1, 2000, alphabet), alphabet) for alphabet in alphabets],
        )
    )
    texts = [
        " ".join(random_text(2, 300, alphabet) for alphabet in alphabets[:n_languages])
        for n_languages in (7, 1)
    ]
    multilingual_row, monolingual_row = (
        identify_languages(documents(spark, texts).coalesce(1), trained_model)
        .orderBy("doc_id")
        .collect()
    )
    assert dict(multilingual_row.mixture) == pytest.approx(
        dict.fromkeys(alphabets[:7], 1 / 7), abs=0.02
    )
    assert dict(monolingual_row.mixture) == {"abc": 1.0}


def test_assigns_language_only_to_texts_with_letters(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "😀"), (3, "x")]),
        "score",
        "mixture",
    )
    predictions_df = identify_languages(docs_df, model)
    assert model.languages == ("aa", "bb", "el")
    assert collect_sorted(
        predictions_df.filter("lang_pred = 'und'").select("doc_id", "score")
    ) == [(doc_id, 0) for doc_id in (0, 1, 2, 8, None)]
    assert (
        predictions_df.filter("lang_pred != 'und' AND score > 0 AND score <= 1").count()
        == 6
    )
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_predictions_are_independent_of_arrow_batch_size(spark, model, configure):
    docs_df = documents(
        spark,
        [random_text(seed, seed % 40, "abcdefghijklmnopqrs") for seed in range(60)],
    ).coalesce(1)
    expected = collect_sorted(identify_languages(docs_df, model))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    assert collect_sorted(identify_languages(docs_df, model)) == expected


def test_language_is_undetermined_without_training_data(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert (
        identify_languages(documents(spark, ["words"]), empty_model).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_held_out_accuracy_is_high_without_label_leakage(spark, data_dir, tmp_path):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs_df.withColumn(
        "lang", F.when(queries.held_out(), "xx").otherwise(F.col("lang"))
    ).write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = (
        queries.document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert (
        predictions_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )
