from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortforge.llm import queries
from cohortforge.llm.quality_scorer import (
    QualitySettings,
    fit_quality_model,
    score_quality,
)
from cohortforge.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LabellingFunction,
    fit_label_model,
    text_signals,
)
from cohortforge.operators.frames import literal_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)


def fluent(seed: int) -> str:
    return " ".join(
        f"The {random_text(seed * 20 + i, 3)} of {random_text(seed * 20 + i + 10, 2)}."
        for i in range(10)
    )


# The low-quality text is synthetic test data.
def make_low_quality_text(seed: int) -> str:
    words = fluent(seed).split()
    return [
        " ".join(f"{word}##" for word in words),
        "!! ".join(words).upper(),
        f"{words[1]} " * 60,
    ][seed % 3]


def test_label_model_estimates_labelling_function_accuracies(spark):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55])
    is_good = rng.random(20_000) < 0.7
    predicted_good = (rng.random((len(is_good), 5)) < accuracies) == is_good[:, None]
    votes = np.where(
        rng.random(predicted_good.shape) < 0.3,
        ABSTAIN,
        np.where(predicted_good, GOOD, BAD),
    )
    votes_df = literal_table(
        spark, zip(votes.tolist(), is_good.tolist()), "votes array<int>, good boolean"
    )

    model = fit_label_model(
        votes_df, [LabellingFunction(str(i), "false") for i in range(5)]
    )
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    n_correct = votes_df.filter(
        (model.posterior(F.col("votes")) > 0.5) == F.col("good")
    ).count()
    assert (
        n_correct
        > (((votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)) == is_good).sum()
    )


def test_text_signals_match_hand_computed_values(spark):
    signals = (
        documents(spark, ["The cat cat #1!"]).select(text_signals("text")).first()[0]
    )
    assert signals[:7] == pytest.approx((4, 1 / 4, 9 / 12, 1 / 9, 1 / 4, 3 / 4, 1 / 4))
    assert signals[7:] == pytest.approx((np.log(4) / np.log(5), 1 / 4, 0))


def test_scorer_generalizes_to_unseen_and_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            fluent(seed) if seed % 4 else make_low_quality_text(seed)
            for seed in range(600)
        ),
        *[make_low_quality_text(0)] * 50,
    ]
    conflicting_columns = "votes", "signals", "text_hash", "good", "score", "n_words"
    model = fit_quality_model(
        with_conflicting_columns(documents(spark, texts), *conflicting_columns),
        QualitySettings(max_rows=500),
    )

    good_docs = [
        (1, fluent(1001)),
        (1, fluent(1001)),
        (None, " ".join(map(fluent, range(2000, 5000)))),
    ]
    bad_docs = [
        (2, make_low_quality_text(1002)),
        (3, make_low_quality_text(1003)),
        (4, make_low_quality_text(1004)),
        (5, None),
        (6, " "),
    ]
    rows = score_quality(
        with_conflicting_columns(
            documents(spark, good_docs + bad_docs), *conflicting_columns
        ),
        model,
    ).collect()
    assert [row.kept for row in rows] == [True] * 3 + [False] * 5
    assert [row.score for row in rows[-2:]] == [0, 0]


@pytest.mark.parametrize("texts", [[], [None], ["one text"]])
def test_handles_insufficient_training_data(spark, texts):
    docs_df = documents(spark, texts)
    assert score_quality(docs_df, fit_quality_model(docs_df)).filter(
        "score BETWEEN 0 AND 1"
    ).count() == len(texts)


def test_sample_corpus_predictions_match_unseen_labels(spark, data_dir):
    scored_df = queries.quality_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    keep_rate_by_label = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.05
