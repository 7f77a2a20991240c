"""Weak supervision for text quality: labelling functions vote, and a label model estimates the accuracy of each.

The label model follows Dawid and Skene (1979). Each labelling function has its own probabilities of voting good, voting
bad or abstaining given the latent class. Expectation-maximisation estimates these from the agreement between functions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.repetition import SYMBOLS, repeated_ngrams
from cohortforge.llm.text_blocks import (
    WHITE_SPACE,
    TextBlock,
    as_numpy,
    byte_lookup_table,
    make_block_udf,
    is_duplicate,
    to_struct_array,
)

ABSTAIN, BAD, GOOD = range(3)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "a and are as be by for from in is it of on that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de du en est et la le les par pas pour que qui sur un une "
    "al con del el es las lo los no para por se su una y"
).split()

SIGNALS = (
    "n_words",
    "symbols_per_word",
    "letter_share",
    "capital_share",
    "exclamations_per_word",
    "plain_word_share",
    "stop_word_share",
    "variety",
    "stutter_share",
    "repeated_phrase_share",
)

_LETTERS = byte_lookup_table(string.ascii_letters) | (np.arange(256) >= 128)
_CAPITALS = byte_lookup_table(string.ascii_uppercase)
_EXCLAMATION = byte_lookup_table("!")


class LabellingFunction(NamedTuple):
    """Two SQL predicates on the ``SIGNALS``. Votes bad if ``bad_if`` holds, else good if ``good_if``, else abstains."""

    name: str
    bad_if: str
    good_if: str = "false"


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", "symbols_per_word > 0.1"),
    LabellingFunction(
        "few_letters", "letter_share < 0.6 OR n_words >= 20 AND letter_share < 0.85"
    ),
    LabellingFunction("shouting", "n_words >= 3 AND capital_share > 0.5"),
    LabellingFunction("exclamations", "n_words >= 3 AND exclamations_per_word > 0.3"),
    LabellingFunction("stutter", "n_words >= 10 AND stutter_share > 0.2"),
    LabellingFunction("repeated_phrases", "repeated_phrase_share > 0.3"),
    LabellingFunction(
        "plain_words",
        "plain_word_share < 0.6",
        "plain_word_share > 0.9 AND stutter_share < 0.1",
    ),
    LabellingFunction(
        "stop_words",
        "n_words >= 40 AND stop_word_share < 0.05",
        "stop_word_share > 0.1 AND variety > 0.8",
    ),
    LabellingFunction(
        "variety",
        "n_words >= 20 AND variety < 0.7",
        "variety > 0.85 AND letter_share > 0.9",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior ``good_share`` and vote probabilities ``chances``, by class (bad, good), labeller and vote."""

    labellers: Sequence[LabellingFunction]
    good_share: float
    chances: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each labelling function, excluding abstentions."""
        p_bad = (1 - self.good_share) * self.chances[0]
        p_good = self.good_share * self.chances[1]
        correct = p_bad[:, BAD] + p_good[:, GOOD]
        incorrect = p_bad[:, GOOD] + p_good[:, BAD]
        return {
            lf.name: float(accuracy)
            for lf, accuracy in zip(self.labellers, correct / (correct + incorrect))
        }

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good given its votes."""
        log_ratios = np.log(self.chances[1] / self.chances[0]).tolist()
        prior = F.lit(math.log(self.good_share / (1 - self.good_share)))
        return 1 / (
            1
            + F.exp(
                -sum(
                    (F.lit(by_vote)[votes[i]] for i, by_vote in enumerate(log_ratios)),
                    prior,
                )
            )
        )


def text_signals(text: Column | str) -> Column:
    """Compute the ``SIGNALS`` over the full text as a struct. All are 0 if the text is null or has no words."""
    return make_block_udf(
        _compute_signals, ", ".join(f"{name} double" for name in SIGNALS)
    )(text)


def apply_labelling_functions(labellers: Sequence[LabellingFunction]) -> Column:
    """Return an array with one vote per labelling function. Requires the ``SIGNALS`` as columns."""
    return F.array(
        *(
            F.expr(f"IF({lf.bad_if}, {BAD}, IF({lf.good_if}, {GOOD}, {ABSTAIN}))")
            for lf in labellers
        )
    )


def fit_label_model(
    votes_df: DataFrame, labellers: Sequence[LabellingFunction], max_iter: int = 500
) -> LabelModel:
    """Fit the label model on ``votes``. Only the counts per vote pattern, at most 3 ** len(labellers), are collected.

    A weak prior assumes that labelling functions are better than random. This prevents label switching and keeps the
    fit well defined on empty input.
    """
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    one_hot_votes = np.eye(3)[
        np.array([votes for votes, _ in patterns], int).reshape(
            len(patterns), len(labellers)
        )
    ]
    counts = np.array([n for _, n in patterns], float)
    prior = np.array([[[1.0, 1.0, 0.1]], [[1.0, 0.1, 1.0]]])

    n_bad = one_hot_votes[:, :, BAD].sum(axis=1)
    n_good = one_hot_votes[:, :, GOOD].sum(axis=1)
    p_good = (n_good + 0.5) / (n_good + n_bad + 1)
    for _ in range(max_iter):
        class_counts = np.stack([1 - p_good, p_good]) * counts
        good_prior = (class_counts[1].sum() + 1) / (counts.sum() + 2)
        vote_counts = np.einsum("cp,plv->clv", class_counts, one_hot_votes) + prior
        vote_probs = vote_counts / vote_counts.sum(axis=2, keepdims=True)
        log_ratios = np.einsum(
            "plv,lv->p", one_hot_votes, np.log(vote_probs[1] / vote_probs[0])
        )
        prev_p_good = p_good
        p_good = good_prior / (good_prior + (1 - good_prior) * np.exp(-log_ratios))
        if np.abs(p_good - prev_p_good).max(initial=0) < 1e-9:
            break
    return LabelModel(labellers, float(good_prior), vote_probs)


def _compute_signals(block: TextBlock) -> pa.Array:
    words = block.split()
    codes, vocabulary = words.encode()
    trimmed = pc.utf8_trim(vocabulary, ".,;:?\"'()")
    n_words = np.maximum(words.counts, 1)
    n_letters = block.count(_LETTERS)
    text_word_keys = words.text_no << 32 | codes
    *_, (_, repeated_phrases, _) = repeated_ngrams(words, codes, 4)
    signals = {
        "n_words": words.counts,
        "symbols_per_word": block.count(SYMBOLS) / n_words,
        "letter_share": n_letters
        / np.maximum(np.diff(block.bounds) - block.count(WHITE_SPACE), 1),
        "capital_share": block.count(_CAPITALS) / np.maximum(n_letters, 1),
        "exclamations_per_word": block.count(_EXCLAMATION) / n_words,
        "plain_word_share": words.mean(as_numpy(pc.utf8_is_alpha(trimmed))[codes]),
        "stop_word_share": words.mean(
            as_numpy(
                pc.is_in(pc.utf8_lower(trimmed), pa.array(STOP_WORDS, trimmed.type))
            )[codes]
        ),
        # The Heaps' law exponent, which unlike the type-token ratio is nearly independent of text length.
        "variety": np.log1p(words.total(~is_duplicate(text_word_keys)))
        / np.log1p(n_words),
        "stutter_share": words.mean(np.diff(text_word_keys, prepend=-1) == 0),
        "repeated_phrase_share": np.bincount(
            words.text_no[repeated_phrases], minlength=len(block)
        )
        / n_words,
    }
    return to_struct_array({name: signals[name].astype(float) for name in SIGNALS})
