from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cohortforge.llm import queries
from cohortforge.llm.sampling import bounded_sample
from cohortforge.llm.toxic_signals import FEATURES, toxicity_features
from cohortforge.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from cohortforge.operators.frames import literal_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    replace_words,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


# The insults in this file, including the fictional ones with the stem "grul", are synthetic test data.
def make_toxic_text(seed: int) -> str:
    suffixes = random.Random(seed).sample(["ak", "esh", "ot", "im", "una", "ix"], 3)
    return " ".join(
        f"{random_text(seed * 7 + i, 15)} grul{suffix}"
        for i, suffix in enumerate(suffixes)
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(doc_id) if doc_id % 5 == 0 else random_text(10_000 + doc_id, 50)
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    near_duplicates = [
        replace_words(f"{make_toxic_text(0)} {random_text(1, 200)} bystander", position)
        for position in range(60, 80)
    ]
    labels += [(400 + i, 1) for i in range(20)] + [
        (None, 1),
        (3, None),
        (4, 7),
        (0, 1),
        (999, 1),
        (420, 0),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, *near_duplicates, None]),
        "label",
        "words",
        "fold",
        "toxic",
    )
    return fit_toxicity_model(
        docs_df,
        literal_table(spark, labels, LABELS_SCHEMA),
        ToxicitySettings(n_trees=5),
    )


def test_features_match_hand_computed_values(spark):
    texts = ["YOU silly 1d10t! Idiooot, grulak?", "you", "idiot", None]
    features_df = documents(spark, texts).select(
        toxicity_features("text", {"idiot": 0.9, "grul*": 0.5})
    )
    sentence_features, _, single_term_features, null_features = (
        dict(zip(FEATURES, row[0])) for row in features_df.coalesce(1).collect()
    )
    expected = {
        "strong_density": 0.4,
        "mild_density": 0.2,
        "weighted_density": 0.46,
        "distinct_density": 0.46,
        "passage_hits": 2.3,
        "second_person_rate": 0.2,
        "second_person_proximity": (0.9 / 2 + 0.9 / 3 + 0.5 / 4) / 3,
        "capitals_rate": 0.2,
        "punctuation_rate": 0.4,
        "obfuscation_rate": 0.4,
        "obfuscated_density": 0.4,
    }
    assert {name: sentence_features[name] for name in expected} == pytest.approx(
        expected
    )
    assert single_term_features["second_person_proximity"] == 0 and not any(
        null_features.values()
    )


def test_lexicon_learns_toxic_stem_and_ignores_cooccurring_words(model):
    learned_terms = set(model.lexicon) - set(ToxicitySettings().lexicon.seed_terms)
    assert "grul*" in learned_terms and all(
        term.startswith("gru") for term in learned_terms
    )


def test_classifies_unseen_texts_and_drops_toxic_rows(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(5, 50)),
        (20, random_text(6, 300_000)),
        (21, "twice"),
        (21, "twice"),
    ]
    rows = [
        *clean_rows,
        (30, make_toxic_text(1001)),
        (None, make_toxic_text(1002).replace("grul", "GR.UL")),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows),
        "score",
        "features",
        "probability",
        "prediction",
        "carried",
    )
    clean_df = drop_toxic(docs_df, model)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted(clean_df.select("doc_id", "text")) == sorted(
        clean_rows, key=repr
    )
    assert score_toxicity(docs_df, model).filter(
        "score BETWEEN 0 AND 1"
    ).count() == len(rows)
    assert (
        "Exchange" not in get_executed_plan(clean_df)
        and get_executed_plan(clean_df).count("ArrowEvalPython") == 1
    )
    assert drop_toxic(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(0, 1), (1, 0), (2, 1)]])
def test_falls_back_to_seed_terms_with_too_few_labels(spark, labels):
    docs_df = documents(spark, [None, "an idiot", "you stupid idiot"])
    fallback_model = fit_toxicity_model(
        docs_df, literal_table(spark, labels, LABELS_SCHEMA)
    )
    assert collect_sorted(drop_toxic(docs_df, fallback_model).select("doc_id")) == [
        (0,),
        (1,),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sorted(bounded_sample(spark.range(0, 5000, 1, n_partitions), "id", 40))
        for n_partitions in (1, 7)
    ]
    assert (
        samples[0]
        == samples[1]
        == collect_sorted(
            spark.range(5000)
            .orderBy(F.shiftrightunsigned(F.xxhash64("id"), 2))
            .limit(40)
        )
    )


def test_held_out_f1_is_high_without_label_leakage(spark, data_dir, tmp_path):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    flipped_label = F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    rows = (
        queries.toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    f1 = (
        2
        * sum(row.predicted * row.toxic for row in rows)
        / sum(row.predicted + row.toxic for row in rows)
    )
    assert f1 > 0.8
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
