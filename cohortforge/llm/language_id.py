"""Language identification for multilingual texts, based on Lui, Lau and Baldwin (2014).

Each language is modelled as a distribution over hashed byte n-grams, and each text as a sequence of short monolingual
spans. Expectation-maximisation (EM) estimates the maximum-likelihood language proportions. The prediction is the set
of top-k languages with the highest likelihood after a per-language penalty.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.text_blocks import (
    SPACE,
    TextBlock,
    as_numpy,
    blocks,
    byte_lookup_table,
    lengths_to_offsets,
    make_block_udf,
    segment_positions,
)
from cohortforge.operators.frames import collect_bounded

UNDETERMINED = "und"
# The broadcast model has one row of weights per language. Exceeding this limit raises an error.
MAX_LANGUAGES = 500

_MAX_NGRAM_ORDER = 4
_NON_LETTER_BYTES = ~byte_lookup_table(string.ascii_letters) & (np.arange(256) < 128)
# Floor on a span's log-likelihood relative to its best language, in nats, so a name or loanword cannot dominate.
_MIN_LOG_LIKELIHOOD = -20.0


@dataclass(frozen=True)
class MixtureSettings:
    """Mixture hyperparameters. ``hash_bits`` and ``smoothing`` define the model; the rest control inference.

    Each additional language must improve a text's log-likelihood by ``penalty * log(1 + n_spans)``. There is no
    other limit on the number of languages per text.
    """

    hash_bits: int = 17
    smoothing: float = 0.01
    span_bytes: int = 24
    em_steps: int = 8
    penalty: float = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages`` and their log-probabilities for each n-gram hash bucket."""

    languages: Sequence[str]
    log_probabilities: np.ndarray
    settings: MixtureSettings


def fit_language_model(
    examples: DataFrame, settings: MixtureSettings = MixtureSettings()
) -> LanguageModel:
    """Fit n-gram frequencies of ``text`` per ``lang``. Rows with a null in either are ignored; duplicates count."""
    labelled = examples.select(F.col("lang").cast("string"), "text").dropna()
    language_rows = collect_bounded(
        examples.select(F.col("lang").cast("string")).dropna().distinct(),
        MAX_LANGUAGES,
        "lang",
    )
    languages = np.array(sorted(row.lang for row in language_rows), object)
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, list(languages), settings),
        "language int, bucket int, n bigint",
    )
    totals = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )

    counts = np.zeros((len(languages), 2**settings.hash_bits), np.float32)
    counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    has_ngrams = counts.any(axis=1)
    frequencies = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
    smoothed = (
        1 - settings.smoothing
    ) * frequencies + settings.smoothing / counts.shape[1]
    return LanguageModel(tuple(languages[has_ngrams]), np.log(smoothed), settings)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the main language ``lang_pred``, its share ``score``, and the ``mixture`` for each row.

    The mixture lists (lang, share) by descending share, with ties broken by language sort order. The result is ``und``
    with score 0 if the text is null or has no letters, or if the model has no languages. Duplicate rows and null ids
    are preserved, other columns are ignored, and no shuffle is required.
    """
    languages = model.languages
    settings = model.settings
    weights = documents.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def predict_block(block: TextBlock) -> pa.Array:
        return _predict_mixtures(
            LanguageModel(languages, weights.value, settings), block
        )

    predict_udf = make_block_udf(
        predict_block, "array<struct<lang: string, share: double>>"
    )
    top_language = F.get("mixture", 0)
    return documents.select("doc_id", predict_udf("text").alias("mixture")).select(
        "doc_id",
        F.coalesce(top_language["lang"], F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(top_language["share"], F.lit(0.0)).alias("score"),
        "mixture",
    )


def _normalise_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of lowercased, space-terminated words and each text's offset in it."""
    words = TextBlock(pc.utf8_lower(block.texts)).split(_NON_LETTER_BYTES)
    data, offsets = words.spaced()
    return data, offsets[words.bounds]


def _hash_ngrams(data: np.ndarray, hash_bits: int) -> Iterator[np.ndarray]:
    """For each order, yield the hash bucket of the n-gram ending at each byte. N-grams never cross a space."""
    ngrams = data.astype(np.uint32)
    for _ in range(_MAX_NGRAM_ORDER):
        yield (ngrams * np.uint32(0x9E3779B1) >> (32 - hash_bits)).astype(np.intp)
        ngrams = np.roll(np.where(data == SPACE, data, ngrams), 1) << 8 | data


def _count_ngrams(
    languages: list[str], settings: MixtureSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_buckets = 2**settings.hash_bits
    counts = defaultdict(lambda: np.zeros(n_buckets, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique():
            for block in blocks(batch["text"].filter(pc.equal(batch["lang"], lang))):
                for buckets in _hash_ngrams(
                    _normalise_words(block)[0], settings.hash_bits
                ):
                    counts[languages.index(lang.as_py())] += np.bincount(
                        buckets, minlength=n_buckets
                    )
    for language_index, bucket_counts in counts.items():
        used_buckets = np.flatnonzero(bucket_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "language": np.full_like(used_buckets, language_index),
                "bucket": used_buckets,
                "n": bucket_counts[used_buckets],
            }
        )


class _Spans:
    """Fixed-size spans over non-empty texts. A shorter final span is weighted in proportion to its length."""

    def __init__(self, lengths: np.ndarray, span_bytes: int):
        self.counts = -(-lengths // span_bytes)
        self.starts = lengths_to_offsets(lengths)[:-1].repeat(
            self.counts
        ) + span_bytes * segment_positions(self.counts)
        self._weights = (
            np.diff(self.starts, append=lengths.sum()) / span_bytes
        ).astype(np.float32)
        self._first = lengths_to_offsets(self.counts)[:-1]

    def proportions(
        self, likelihoods: np.ndarray, n_steps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM on (language, span) likelihoods. Return (language, text) shares and each text's log-likelihood."""
        shares = np.full(
            (len(likelihoods), len(self.counts)), 1 / len(likelihoods), np.float32
        )
        for _ in range(n_steps if len(likelihoods) > 1 else 0):
            joint = likelihoods * shares.repeat(self.counts, axis=1)
            joint *= self._weights / joint.sum(axis=0)
            expected_counts = np.add.reduceat(joint, self._first, axis=1) + np.float32(
                1e-9
            )
            shares = expected_counts / expected_counts.sum(axis=0)
        log_likelihoods = np.log(
            (likelihoods * shares.repeat(self.counts, axis=1)).sum(axis=0)
        )
        return shares, np.add.reduceat(log_likelihoods, self._first, dtype=float)


def _predict_mixtures(model: LanguageModel, block: TextBlock) -> pa.Array:
    is_classifiable = as_numpy(pc.match_substring_regex(block.texts, r"\p{L}")) & bool(
        model.languages
    )
    n_selected = np.zeros(len(block), np.int64)
    languages = np.zeros(0, np.int64)
    shares = np.zeros(0)
    if is_classifiable.any():
        data, offsets = _normalise_words(TextBlock(block.texts.filter(is_classifiable)))
        spans = _Spans(np.diff(offsets), model.settings.span_bytes)
        n_selected[is_classifiable], languages, shares = _select_languages(
            spans, _span_likelihoods(model, data, spans), model.settings
        )
    fields = [pa.array(model.languages, pa.string()).take(languages), pa.array(shares)]
    offsets = lengths_to_offsets(n_selected).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["lang", "share"])
    )


def _span_likelihoods(
    model: LanguageModel, data: np.ndarray, spans: _Spans
) -> np.ndarray:
    """Return (language, span) likelihoods relative to each span's best language.

    Log-likelihoods are averaged over the n-gram orders because every order covers the same bytes.
    """
    log_likelihoods = np.zeros((len(model.languages), len(spans.starts)), np.float32)
    for buckets in _hash_ngrams(data, model.settings.hash_bits):
        for log_likelihood, log_probabilities in zip(
            log_likelihoods, model.log_probabilities
        ):
            log_likelihood += np.add.reduceat(
                log_probabilities.take(buckets), spans.starts
            )
    return np.exp(
        np.maximum(
            (log_likelihoods - log_likelihoods.max(axis=0)) / _MAX_NGRAM_ORDER,
            _MIN_LOG_LIKELIHOOD,
        )
    )


def _select_languages(
    spans: _Spans, likelihoods: np.ndarray, settings: MixtureSettings
) -> tuple[np.ndarray, ...]:
    """Return each text's language count, plus the selected language indices and shares flattened in text order.

    The candidate set grows until even the full mixture's log-likelihood cannot offset the penalty for another language.
    """
    full_shares, full_log_likelihood = spans.proportions(likelihoods, settings.em_steps)
    ranking = np.argsort(-full_shares, axis=0, kind="stable")
    penalty = settings.penalty * np.log1p(spans.counts)

    n_selected = np.zeros(len(penalty), np.int64)
    best_score = np.full(len(penalty), -np.inf)
    best_shares = np.zeros(ranking.T.shape)
    for k in range(1, len(ranking) + 1):
        if not (can_improve := full_log_likelihood - k * penalty > best_score).any():
            break
        top_likelihoods = np.take_along_axis(
            likelihoods, ranking[:k].repeat(spans.counts, axis=1), axis=0
        )
        shares, log_likelihood = spans.proportions(top_likelihoods, settings.em_steps)
        score = log_likelihood - k * penalty
        improved = can_improve & (score > best_score)
        n_selected[improved], best_score[improved], best_shares[improved, :k] = (
            k,
            score[improved],
            shares.T[improved],
        )
    order = np.argsort(-best_shares, axis=1, kind="stable")
    is_selected = np.arange(len(ranking)) < n_selected[:, None]
    return (
        n_selected,
        np.take_along_axis(ranking.T, order, 1)[is_selected],
        np.take_along_axis(best_shares, order, 1)[is_selected],
    )
