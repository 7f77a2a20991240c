"""A weakly supervised quality classifier: a linear model over hashed features, trained on label model output.

The features are words, word shapes and repetition rather than the labelling functions' thresholds, so the classifier
can also score texts on which every labelling function abstains.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cohortforge.llm.corpus import text_hash
from cohortforge.llm.sampling import bounded_sample
from cohortforge.llm.text_blocks import (
    TextBlock,
    Words,
    blocks,
    byte_lookup_table,
    make_block_udf,
    segment_positions,
    splitmix64,
    is_duplicate,
)
from cohortforge.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    fit_label_model,
    text_signals,
    apply_labelling_functions,
)
from cohortforge.session import materialize

THRESHOLD = 0.5

# Word shapes map lowercase letters to "a", uppercase to "A" and digits to "0". Other ASCII characters are unchanged.
_LOWERCASE_BYTES = byte_lookup_table(string.ascii_lowercase) | (np.arange(256) >= 128)
_CHAR_SHAPES = np.select(
    [
        _LOWERCASE_BYTES,
        byte_lookup_table(string.ascii_uppercase),
        byte_lookup_table(string.digits),
    ],
    list(b"aA0"),
    np.arange(256),
)


@dataclass(frozen=True)
class QualitySettings:
    """Training settings. The label model uses all documents; the classifier at most ``max_rows`` distinct texts."""

    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS
    max_rows: int = 20_000
    hash_bits: int = 16
    penalty: float = 0.01
    l1_share: float = 0.5
    max_steps: int = 30


@dataclass(frozen=True)
class QualityModel:
    """The label model used for training and the classifier's weight for each hash bucket."""

    label_model: LabelModel
    weights: np.ndarray
    intercept: float


def fit_quality_model(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit on ``text`` alone, treating nulls as empty. Texts are deduplicated for the classifier, not the label model.

    Empty input produces a model that always predicts 0.5.
    """
    signals = documents.select(
        text_hash(), text_signals("text").alias("signals")
    ).select("text_hash", "signals.*")
    votes = materialize(
        signals.select(
            "text_hash", apply_labelling_functions(settings.labellers).alias("votes")
        )
    )
    label_model = fit_label_model(votes, settings.labellers)

    sample = materialize(
        bounded_sample(votes.distinct(), "text_hash", settings.max_rows)
    )
    if sample.count() == 0:
        return QualityModel(label_model, np.zeros(2**settings.hash_bits), 0.0)
    texts = (
        documents.select(text_hash(), "text")
        .join(F.broadcast(sample), "text_hash")
        .dropDuplicates(["text_hash"])
    )
    labelled = texts.select("text", label_model.posterior(F.col("votes")).alias("good"))
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    examples = _vectorize_text(labelled.coalesce(n_cores), settings.hash_bits)

    # Log loss on a soft label equals that of a positive and a negative copy of the row, weighted by class probability.
    weighted_examples = materialize(examples).selectExpr(
        "features", "posexplode(array(1 - good, good)) AS (label, weight)"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=settings.penalty,
        elasticNetParam=settings.l1_share,
        maxIter=settings.max_steps,
    )
    classifier = estimator.fit(weighted_examples)
    return QualityModel(
        label_model, classifier.coefficients.toArray(), classifier.intercept
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability that the full text is high quality) and ``kept`` for each row.

    ``kept`` is true when ``score >= threshold``. Texts that are null or have no words score 0. Duplicate rows and null
    ids are preserved, other columns are ignored, and no shuffle is required.
    """
    score_udf = make_block_udf(
        partial(_score_block, model.weights, model.intercept), "double"
    )
    return documents.select("doc_id", score_udf("text").alias("score")).withColumn(
        "kept", F.col("score") >= threshold
    )


def _hash_features(
    block: TextBlock, words: Words, n_buckets: int
) -> Iterator[np.ndarray]:
    """Yield each word's hash bucket per feature family. Feature values are counts normalised by the word count."""
    codes, vocabulary = words.encode()
    lowercased = TextBlock(pc.utf8_lower(vocabulary))
    positional_hashes = splitmix64(
        segment_positions(np.diff(lowercased.bounds)) << 8 | lowercased.data
    )
    vocabulary_hashes = np.add.reduceat(positional_hashes, lowercased.bounds[:-1])
    shape = (
        _CHAR_SHAPES[block.data[words.starts]] << 8
        | _CHAR_SHAPES[block.data[words.ends - 1]]
    )
    has_previous = np.diff(words.text_no, prepend=-1) == 0
    unigrams = splitmix64(words.text_no << 32 | codes + 1)
    bigrams = splitmix64(np.roll(unigrams, 1) * has_previous) + unigrams
    repetition_flags = (
        is_duplicate(unigrams)
        + 2 * is_duplicate(bigrams)
        + 4 * (has_previous & (unigrams == np.roll(unigrams, 1)))
    )
    families = (
        vocabulary_hashes[codes],
        shape,
        np.roll(shape, 1) * has_previous << 16 | shape,
        repetition_flags,
    )
    for family, keys in enumerate(families):
        yield (
            splitmix64(keys.astype(np.uint64) * len(families) + family) % n_buckets
        ).astype(np.intp)


def _score_block(weights: np.ndarray, intercept: float, block: TextBlock) -> pa.Array:
    words = block.split()
    log_odds = intercept + words.mean(
        sum(weights[buckets] for buckets in _hash_features(block, words, len(weights)))
    )
    return pa.array(np.where(words.counts > 0, (1 + np.tanh(log_odds / 2)) / 2, 0.0))


def _vectorize_text(labelled: DataFrame, hash_bits: int) -> DataFrame:
    """Replace ``text`` with a ``features`` column of Spark ML sparse vectors."""
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def vectorize_block(block: TextBlock) -> pa.Array:
        words = block.split()
        flat_indices = np.concatenate(
            [
                words.text_no << hash_bits | buckets
                for buckets in _hash_features(block, words, 2**hash_bits)
            ]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        offsets = np.searchsorted(
            flat_indices >> hash_bits, np.arange(len(block) + 1)
        ).astype(np.int32)
        fields = [
            np.zeros(len(block), np.int8),
            np.full(len(block), 2**hash_bits, np.int32),
            pa.ListArray.from_arrays(
                offsets, (flat_indices % 2**hash_bits).astype(np.int32)
            ),
            pa.ListArray.from_arrays(
                offsets, counts / words.counts[flat_indices >> hash_bits]
            ),
        ]
        return pa.StructArray.from_arrays(fields, vector_type.names).cast(vector_type)

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.concat_arrays(
                [vectorize_block(block) for block in blocks(batch["text"])]
            )
            yield pa.record_batch({"features": features, "good": batch["good"]})

    return labelled.mapInArrow(
        vectorize_batches,
        StructType().add("features", VectorUDT()).add("good", "double"),
    )
