"""Dense features for toxicity classification: lexicon hits, second-person targeting, emphasis and obfuscation."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from cohortforge.llm.text_blocks import (
    WHITE_SPACE,
    TextBlock,
    Words,
    as_numpy,
    byte_lookup_table,
    make_block_udf,
    is_duplicate,
)

# Maps each term to the probability that a text containing it is toxic. Terms ending in STEM_WILDCARD match by prefix.
Lexicon = Mapping[str, float]
STEM_WILDCARD = "*"
STRONG_TERM_THRESHOLD = 0.85
# Hits are summed over a sliding window of this many words, since very long texts accumulate some by chance.
PASSAGE_WORDS = 400

FEATURES = (
    "log_words",
    "strong_density",
    "mild_density",
    "weighted_density",
    "distinct_density",
    "passage_hits",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_density",
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself you're u ur du dich dir dein deine euch "
    "tu toi ton tes vous votre tú usted ustedes vosotros"
).split()

_SEPARATORS = WHITE_SPACE | byte_lookup_table(',;:?"()[]{}<>/|')
_STRIP_CHARS = string.punctuation + "“”„‘’«»¿¡…–—"
_EMPHASIS_BYTES = byte_lookup_table("!?")
# Map leetspeak digits and symbols back to letters, and remove separators inserted between letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[013457@$!.\-_*]|[013457]\pL",
        *(3 * letter for letter in string.ascii_lowercase),
    ]
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")


def distinct_words(text: Column | str) -> Column:
    """Return the distinct words of a text, normalized for lexicon lookup."""
    return make_block_udf(_distinct_words, "array<string>")(text)


def toxicity_features(text: Column | str, lexicon: Lexicon) -> Column:
    """Compute the ``FEATURES`` vector over the full text. All features are 0 if the text is null or has no words."""
    return make_block_udf(partial(_compute_features, dict(lexicon)), "array<double>")(
        text
    )


def _distinct_words(block: TextBlock) -> pa.Array:
    words = block.split(_SEPARATORS)
    codes, vocabulary = words.encode()
    normalized = (
        pc.utf8_lower(pc.utf8_trim(vocabulary, _STRIP_CHARS))
        .cast(pa.string())
        .dictionary_encode()
    )
    text_word_keys = as_numpy(
        pa.array(words.text_no << 32 | as_numpy(normalized.indices)[codes]).unique()
    )
    offsets = np.searchsorted(text_word_keys >> 32, np.arange(len(block) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, normalized.dictionary.take(text_word_keys & 0xFFFF_FFFF)
    )


def _compute_features(lexicon: Lexicon, block: TextBlock) -> pa.Array:
    words = block.split(_SEPARATORS)
    codes, vocabulary = words.encode()
    trimmed = pc.utf8_trim(vocabulary, _STRIP_CHARS)
    normalized = pc.utf8_lower(trimmed)
    is_obfuscated = as_numpy(pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN))
    literal_weights = _weights(normalized, lexicon)
    vocab_weights = literal_weights.copy()
    vocab_weights[is_obfuscated] = np.maximum(
        literal_weights[is_obfuscated],
        _deobfuscated_weights(normalized.filter(is_obfuscated), lexicon),
    )
    is_all_caps = as_numpy(
        pc.and_(pc.utf8_is_upper(trimmed), pc.greater(pc.utf8_length(trimmed), 1))
    )
    is_second_person = as_numpy(
        pc.is_in(normalized, pa.array(SECOND_PERSON_PRONOUNS, normalized.type))
    )[codes]

    hit_idx = np.flatnonzero((vocab_weights > 0)[codes])
    weights = vocab_weights[codes[hit_idx]]
    n_words = np.maximum(words.counts, 1)

    def sum_by_text(hit_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_no[hit_idx], hit_values, len(block))

    n_hits = np.maximum(sum_by_text(weights > 0), 1)
    hit_codes = as_numpy(normalized.take(codes[hit_idx]).dictionary_encode().indices)
    features = {
        "log_words": np.log1p(words.counts),
        "strong_density": sum_by_text(weights >= STRONG_TERM_THRESHOLD) / n_words,
        "mild_density": sum_by_text(weights < STRONG_TERM_THRESHOLD) / n_words,
        "weighted_density": sum_by_text(weights) / n_words,
        "distinct_density": sum_by_text(
            weights * ~is_duplicate(words.text_no[hit_idx] << 32 | hit_codes)
        )
        / n_words,
        "passage_hits": _max_passage_weight(words, hit_idx, weights),
        "second_person_rate": words.mean(is_second_person),
        "second_person_proximity": sum_by_text(
            weights
            * _pronoun_proximity(words, hit_idx, np.flatnonzero(is_second_person))
        )
        / n_hits,
        "capitals_rate": words.mean(is_all_caps[codes]),
        "punctuation_rate": block.count(_EMPHASIS_BYTES) * (words.counts > 0) / n_words,
        "obfuscation_rate": words.mean(is_obfuscated[codes]),
        "obfuscated_density": sum_by_text(weights > literal_weights[codes[hit_idx]])
        / n_words,
    }
    feature_matrix = np.stack(
        [features[name] for name in FEATURES], axis=1, dtype=float
    )
    return pa.FixedSizeListArray.from_arrays(
        feature_matrix.ravel(), len(FEATURES)
    ).cast(pa.list_(pa.float64()))


def _weights(words: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return the highest weight among the lexicon terms matching each word, or 0 if none match."""
    weights = np.zeros(len(words))
    for stem_length in {
        len(term) - 1 if term.endswith(STEM_WILDCARD) else None for term in lexicon
    }:
        terms = [
            term
            for term in lexicon
            if (len(term) - 1 if term.endswith(STEM_WILDCARD) else None) == stem_length
        ]
        lookup_keys = (
            words
            if stem_length is None
            else pc.utf8_slice_codeunits(words, 0, stem_length)
        )
        term_idx = pc.index_in(
            lookup_keys, pa.array([term[:stem_length] for term in terms], words.type)
        ).fill_null(-1)
        weights = np.maximum(
            weights, np.array([*map(lexicon.get, terms), 0.0])[as_numpy(term_idx)]
        )
    return weights


def _deobfuscated_weights(words: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Look up weights after decoding leetspeak and collapsing runs of three or more characters to one or two."""
    decoded = " ".join(words.to_pylist()).translate(_LEETSPEAK_TABLE)
    variants = (
        _REPEATED_CHAR_PATTERN.sub(replacement, decoded).split(" ")[: len(words)]
        for replacement in (r"\1", r"\1\1")
    )
    return np.maximum(
        *(_weights(pa.array(variant, pa.string()), lexicon) for variant in variants)
    )


def _max_passage_weight(
    words: Words, hit_idx: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each text's maximum total hit weight over a sliding window of ``PASSAGE_WORDS`` words.

    Weights are scaled to whole thousandths so that the sums are exact.
    """
    text_idx = words.text_no[hit_idx]
    prefix_sums = np.append(0, np.rint(1000 * weights).cumsum())
    window_ends = np.searchsorted(
        hit_idx, np.minimum(hit_idx + PASSAGE_WORDS, words.bounds[text_idx + 1])
    )
    max_weights = np.zeros(len(words.counts))
    np.maximum.at(max_weights, text_idx, prefix_sums[window_ends] - prefix_sums[:-1])
    return max_weights / 1000


def _pronoun_proximity(
    words: Words, hit_idx: np.ndarray, pronoun_idx: np.ndarray
) -> np.ndarray:
    """Return each hit's inverse word distance to the nearest pronoun in the same text, or 0 if there is none."""
    if not len(pronoun_idx):
        return np.zeros(len(hit_idx))
    neighbor_idx = pronoun_idx.take(
        np.searchsorted(pronoun_idx, hit_idx) - np.array([[1], [0]]), mode="clip"
    )
    return (
        (words.text_no[neighbor_idx] == words.text_no[hit_idx])
        / np.maximum(np.abs(neighbor_idx - hit_idx), 1)
    ).max(axis=0)
