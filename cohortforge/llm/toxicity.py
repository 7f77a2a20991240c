"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.sampling import bounded_sample
from cohortforge.llm.toxic_lexicon import LexiconSettings, learn_lexicons
from cohortforge.llm.toxic_signals import (
    FEATURES,
    Lexicon,
    distinct_words,
    toxicity_features,
)
from cohortforge.operators.frames import literal_table
from cohortforge.session import materialize

THRESHOLD = 0.3

# Boosting makes many short passes over the sample. With fewer rows per task, scheduling overhead dominates.
_FEATURE_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. Up to ``max_rows`` labelled documents are sampled by id hash and split into ``n_folds``."""

    max_rows: int = 20_000
    n_folds: int = 4
    n_trees: int = 20
    tree_depth: int = 3
    learning_rate: float = 0.2
    min_leaf_rows: int = 5
    lexicon: LexiconSettings = LexiconSettings()
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Without trees, it falls back to counting seed terms and rejects a passage with two hits."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a classifier on document ``text``, joined on ``doc_id`` to the ``toxic`` column (1 or 0) of ``labels``.

    Features are computed out-of-fold: each fold uses a lexicon learnt on the other folds, which prevents target
    leakage through the lexicon. The first fold is held out from tree training and used for calibration.

    Null ids and labels other than 0 and 1 are ignored, null text is treated as empty, and conflicting labels resolve
    to toxic. Duplicates count once, and other columns are ignored. If either class has fewer than ``min_leaf_rows``
    training rows, the model has no trees.
    """
    sample = _sample_labelled_documents(documents, labels, settings)
    is_train = F.col("fold") > 0
    class_count_exprs = (
        F.count_if(is_train & (F.col("label") == label)) for label in (0, 1)
    )
    n_rows, *class_counts = sample.agg(F.count("*"), *class_count_exprs).first()
    if min(class_counts) < settings.min_leaf_rows:
        return ToxicityModel(settings.lexicon.seeds())

    lexicon, fold_lexicons = learn_lexicons(sample, settings.n_folds, settings.lexicon)
    fold_dfs = (
        sample.filter(F.col("fold") == fold).select(
            "row_no", "fold", "label", _feature_vector(fold_lexicon)
        )
        for fold, fold_lexicon in enumerate(fold_lexicons)
    )
    n_tasks = math.ceil(n_rows / _FEATURE_ROWS_PER_TASK)
    features_df = materialize(
        reduce(DataFrame.union, fold_dfs)
        .repartition(n_tasks)
        .sortWithinPartitions("row_no")
    )
    trees = GBTClassifier(
        maxIter=settings.n_trees,
        maxDepth=settings.tree_depth,
        stepSize=settings.learning_rate,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=256,
        checkpointInterval=-1,
        seed=settings.seed,
    ).fit(features_df.filter(is_train))

    # Two anchor points keep the calibration curve rising from 0 to 1 even if the holdout is tiny or lacks a class.
    anchors = literal_table(
        features_df.sparkSession, [(0.0, 0), (1.0, 1)], "raw_score double, label int"
    )
    holdout_df = (
        _with_raw_score(features_df.filter(~is_train), trees)
        .select("raw_score", "label")
        .union(anchors)
    )
    calibration = IsotonicRegression(
        featuresCol="raw_score", predictionCol="score"
    ).fit(holdout_df)
    return ToxicityModel(lexicon, trees, calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the calibrated probability that the full text is toxic, for each input row.

    Null text is scored as empty. The score depends only on the text and requires no shuffle.
    """
    return _score_documents(documents, F.col("doc_id"), model).withColumnRenamed(
        "carried", "doc_id"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return (
        _score_documents(documents, F.struct("*"), model)
        .filter(F.col("score") < threshold)
        .select("carried.*")
    )


def _score_documents(
    documents: DataFrame, passthrough: Column, model: ToxicityModel
) -> DataFrame:
    if model.trees is None:
        hits = toxicity_features("text", model.lexicon)[FEATURES.index("passage_hits")]
        return documents.select(
            passthrough.alias("carried"), (1 - F.exp(-hits / 4)).alias("score")
        )
    raw_df = _with_raw_score(
        documents.select(passthrough.alias("carried"), _feature_vector(model.lexicon)),
        model.trees,
    )
    return model.calibration.transform(raw_df).select("carried", "score")


def _feature_vector(lexicon: Lexicon) -> Column:
    return array_to_vector(toxicity_features("text", lexicon)).alias("features")


def _with_raw_score(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn(
        "raw_score", vector_to_array(F.col("probability"))[1]
    )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample labelled texts with their distinct words, removing most near-duplicates with a bottom-k MinHash sketch.

    Without deduplication, every rare word in a heavily duplicated toxic text would look abusive and leak across folds.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").try_cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    sampled_labels = bounded_sample(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")),
        "doc_id",
        settings.max_rows,
    )
    labelled_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    tokenized_df = labelled_df.select(
        "label", "text", distinct_words("text").alias("words")
    )
    sketch = F.xxhash64(
        F.slice(F.sort_array(F.transform("words", lambda word: F.xxhash64(word))), 1, 4)
    )
    deduplicated_df = tokenized_df.groupBy(sketch.alias("sketch"), "label").agg(
        F.min("text").alias("text")
    )
    sample = deduplicated_df.select(
        F.xxhash64("sketch", "label").alias("row_no"),
        F.pmod("sketch", F.lit(settings.n_folds)).alias("fold"),
        "label",
        "text",
        distinct_words("text").alias("words"),
    )
    # A Python UDF holds memory for each partition until its task ends, so coalesce only after materializing.
    return materialize(sample).coalesce(
        documents.sparkSession.sparkContext.defaultParallelism
    )
