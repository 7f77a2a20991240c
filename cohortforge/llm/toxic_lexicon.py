"""Learn a lexicon of abusive words and stems, in any language, from document-level labels.

Spark counts term occurrences by label. Greedy set cover then selects a small subset of the high-precision terms that
covers the toxic texts. Benign words that only co-occur with abuse have no marginal gain once the abuse is covered.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.toxic_signals import STEM_WILDCARD, Lexicon
from cohortforge.operators.frames import literal_table

# Common English, German, French and Spanish insults, used to seed the lexicon before training.
SEED_TERMS = (
    "asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser moron scum stupid "
    "arschloch dummkopf trottel vollidiot abruti connard crétin salaud cabrón estúpido gilipollas idiota imbécil"
).split()


@dataclass(frozen=True)
class LexiconSettings:
    """Lexicon training parameters. A candidate term has at least ``min_precision`` of its occurrences in toxic texts.

    Set cover runs on the ``max_candidates`` most frequent candidates, and a text is covered after ``hits_per_text``
    hits. A term's gain is the number of newly covered hits minus ``clean_cost`` per occurrence in a clean text. To be
    selected, it must have a gain of at least ``min_gain`` and contribute to covering at least ``min_texts`` texts.
    """

    seed_terms: tuple[str, ...] = tuple(SEED_TERMS)
    seed_weight: float = 0.9
    stem_lengths: range = range(3, 9)
    min_texts: int = 2
    min_precision: float = 0.5
    max_candidates: int = 10_000
    hits_per_text: int = 3
    clean_cost: float = 0.5
    min_gain: float = 5.0

    def seeds(self) -> dict[str, float]:
        """Return the initial lexicon, mapping each seed term to ``seed_weight``."""
        return dict.fromkeys(self.seed_terms, self.seed_weight)


def learn_lexicons(
    sample_df: DataFrame, n_folds: int, settings: LexiconSettings
) -> tuple[Lexicon, list[Lexicon]]:
    """Fit one lexicon on the full sample, and one per fold with that fold held out.

    ``sample_df`` must have a unique ``row_no``, a ``fold``, a 0/1 ``label`` and the distinct ``words`` of each text.
    """
    matches_df = _match_terms(sample_df, settings)
    count_exprs = [
        F.count_if(F.expr(f"fold = {fold} AND label = {label}"))
        for fold in range(n_folds)
        for label in (0, 1)
    ]
    term_stats_df = matches_df.groupBy("term").agg(
        F.sum("label").alias("n_toxic"),
        F.avg("label").alias("precision"),
        F.array(*count_exprs).alias("tallies"),
    )
    eligible_df = term_stats_df.filter(
        (F.col("n_toxic") >= settings.min_gain)
        & (F.col("precision") >= settings.min_precision)
    )
    candidates = eligible_df.orderBy(
        F.desc("n_toxic"), F.length("term").desc(), "term"
    ).take(settings.max_candidates)

    terms = [row.term for row in candidates]
    term_index_df = F.broadcast(
        literal_table(
            sample_df.sparkSession, enumerate(terms), "term_no int, term string"
        )
    )
    postings = (
        matches_df.filter("label = 1")
        .join(term_index_df, "term")
        .groupBy("term_no", "row_no", "fold")
        .count()
        .toArrow()
    )
    term_idx, row_ids, fold_ids, hits = (
        column.to_numpy() for column in postings.columns
    )
    text_idx = np.unique(row_ids, return_inverse=True)[1]
    counts_by_fold = np.array([row.tallies for row in candidates]).reshape(
        len(terms), n_folds, 2
    )

    def fit_lexicon(holdout_fold: int | None) -> Lexicon:
        train_mask = fold_ids != holdout_fold
        clean_counts, toxic_counts = (
            counts_by_fold[:, np.arange(n_folds) != holdout_fold].sum(axis=1).T
        )
        selected = _greedy_set_cover(
            terms,
            np.stack([term_idx, text_idx, hits])[:, train_mask],
            clean_counts,
            settings,
        )
        learned_weights = {
            terms[idx]: float(
                toxic_counts[idx] / (toxic_counts[idx] + clean_counts[idx] + 1)
            )
            for idx in selected
        }
        return settings.seeds() | learned_weights

    return fit_lexicon(None), [fit_lexicon(fold) for fold in range(n_folds)]


def _match_terms(sample_df: DataFrame, settings: LexiconSettings) -> DataFrame:
    """Explode each text's distinct words into one row per matching ``term``: the word itself and its stems."""
    words_df = sample_df.select(
        "row_no", "fold", "label", F.explode("words").alias("word")
    ).filter("word != ''")
    stem_lengths_df = words_df.withColumn(
        "n", F.explode(F.lit([0, *settings.stem_lengths]))
    ).filter("n <= length(word)")
    return stem_lengths_df.selectExpr(
        "row_no",
        "fold",
        "label",
        f"IF(n = 0, word, concat(left(word, n), '{STEM_WILDCARD}')) AS term",
    )


def _greedy_set_cover(
    terms: list[str],
    postings: np.ndarray,
    clean_counts: np.ndarray,
    settings: LexiconSettings,
) -> list[int]:
    """Repeatedly select the term with the highest marginal gain, and return the selected indices.

    Terms that match any of the same words as a selected term are pruned to avoid double-counting.
    """
    term_idx, text_idx, hits = postings
    remaining_hits = np.full(text_idx.max(initial=0) + 1, settings.hits_per_text)
    selected = []
    while len(term_idx):
        covered_hits = np.minimum(hits, remaining_hits[text_idx])
        gains = (
            np.bincount(term_idx, covered_hits, len(clean_counts))
            - settings.clean_cost * clean_counts
        )
        gains[
            np.bincount(term_idx, covered_hits > 0, len(clean_counts))
            < settings.min_texts
        ] = 0
        if gains[best_idx := gains.argmax()] < settings.min_gain:
            break
        selected.append(best_idx)
        remaining_hits[text_idx[term_idx == best_idx]] -= covered_hits[
            term_idx == best_idx
        ]
        gains[
            [
                _term_covers(terms[best_idx], term)
                or _term_covers(term, terms[best_idx])
                for term in terms
            ]
        ] = 0
        is_active = (gains[term_idx] >= settings.min_gain) & (
            remaining_hits[text_idx] > 0
        )
        term_idx = term_idx[is_active]
        text_idx = text_idx[is_active]
        hits = hits[is_active]
    return selected


def _term_covers(term: str, other: str) -> bool:
    return (
        other.startswith(term[:-1]) if term.endswith(STEM_WILDCARD) else term == other
    )
