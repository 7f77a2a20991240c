"""Repetition-based quality filters that measure the fraction of characters in duplicate word n-grams and lines.

The default thresholds come from Rae et al., "Scaling Language Models" (2021), table A1.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.text_blocks import (
    TextBlock,
    Words,
    as_numpy,
    byte_lookup_table,
    factorize_keys,
    lengths_to_offsets,
    make_block_udf,
    splitmix64,
    is_duplicate,
    to_struct_array,
)

SYMBOLS = byte_lookup_table("#*$%&|<>")
_LINE_BREAK = byte_lookup_table("\n")
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filters. Character fractions are relative to the number of code points in words.

    The base rule requires at least ``min_words`` words, with at most ``max_repeat_percent`` percent of them in
    repeated windows of ``repeat_window`` words. ``top_ngram`` and ``duplicate_ngrams`` map an n-gram length to a
    maximum character fraction: the former for the repeated n-gram that covers the most characters, the latter for all
    repeated n-grams, including their first occurrences.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    duplicate_lines: float = 0.30
    duplicate_line_chars: float = 0.20
    top_ngram: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    duplicate_ngrams: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    def limits(self) -> dict[str, float]:
        """Return the maximum allowed value of each ``*_share`` metric, keyed by column name."""
        return {
            "dup_line_share": self.duplicate_lines,
            "dup_line_char_share": self.duplicate_line_chars,
            **{f"top_{n}gram_share": limit for n, limit in self.top_ngram.items()},
            **{
                f"dup_{n}gram_share": limit
                for n, limit in self.duplicate_ngrams.items()
            },
        }


def check_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics and evaluate the rules for each document in a single scan, without a shuffle.

    Returns one row per input row, including duplicates and null ids, with ``doc_id``, five count columns,
    ``base_failed``, ``kept``, the ``*_share`` metrics, and ``broken_rules``, which lists the metrics that exceed their
    limit. A metric equal to its limit passes. Words are split on ASCII whitespace. Null or empty text has no words, so
    all its metrics are 0 and it fails the base rule. Other columns are ignored, and empty input gives empty output.
    """
    limits = rules.limits()
    fields = [
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
        *(f"{name} double" for name in limits),
    ]
    metrics_udf = make_block_udf(
        partial(_compute_repetition_metrics, rules), ", ".join(fields)
    )
    metrics_df = documents.select(
        "doc_id", metrics_udf("text").alias("figures")
    ).select("doc_id", "figures.*")

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    violations = F.array_compact(
        F.array(*(F.when(F.col(name) > limit, name) for name, limit in limits.items()))
    )
    flag_columns = base_failed.alias("base_failed"), (
        ~base_failed & (F.size(violations) == 0)
    ).alias("kept")
    return metrics_df.select(
        "doc_id",
        *_COUNT_COLUMNS,
        *flag_columns,
        *limits,
        F.array_join(violations, ",").alias("broken_rules"),
    )


def repeated_ngrams(
    words: Words, codes: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(n, start word indices, occurrence counts)`` of the n-grams repeated within a text, for n in 1..max_n.

    A 64-bit rolling hash is extended by one word per step. Only repeated n-grams are extended, because a unique
    n-gram cannot be the prefix of a longer repeated one.
    """
    word_hashes = splitmix64(words.text_no << 32 | codes + 1)
    text_end = words.bounds[1:][words.text_no]
    starts = np.arange(len(words))
    rolling_hashes = np.zeros(len(words), np.uint64)
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= text_end[starts]
        starts = starts[in_bounds]
        rolling_hashes = (
            splitmix64(rolling_hashes[in_bounds]) + word_hashes[starts + n - 1]
        )
        ngram_ids = factorize_keys(rolling_hashes)
        ngram_counts = np.bincount(ngram_ids)[ngram_ids]
        is_repeated = ngram_counts > 1
        starts = starts[is_repeated]
        rolling_hashes = rolling_hashes[is_repeated]
        yield n, starts, ngram_counts[is_repeated]


def _compute_repetition_metrics(rules: RepetitionRules, block: TextBlock) -> pa.Array:
    words = block.split()
    codes, vocabulary = words.encode()
    char_offsets = lengths_to_offsets(as_numpy(pc.utf8_length(vocabulary))[codes])
    word_chars = np.diff(char_offsets[words.bounds])
    char_denominator = np.maximum(word_chars, 1)
    n_lines, n_dup_lines, dup_line_chars = _compute_line_stats(
        block, words, char_offsets
    )
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": block.count(SYMBOLS),
        "n_dup_lines": n_dup_lines,
        "dup_line_share": n_dup_lines / np.maximum(n_lines, 1),
        "dup_line_char_share": dup_line_chars / char_denominator,
    }
    max_n = max([rules.repeat_window, *rules.top_ngram, *rules.duplicate_ngrams])
    for n, starts, ngram_counts in repeated_ngrams(words, codes, max_n):
        text_idx = words.text_no[starts]
        # Clip each n-gram at the start of the next one to avoid double-counting overlapping words.
        ends = np.minimum(starts + n, np.append(starts, len(words))[1:])
        if n == rules.repeat_window:
            metrics["n_repeat_words"] = np.bincount(text_idx, ends - starts, len(block))
        if n in rules.duplicate_ngrams:
            dup_ngram_chars = np.bincount(
                text_idx, char_offsets[ends] - char_offsets[starts], len(block)
            )
            metrics[f"dup_{n}gram_share"] = dup_ngram_chars / char_denominator
        if n in rules.top_ngram:
            top_ngram_chars = np.zeros(len(block), np.int64)
            np.maximum.at(
                top_ngram_chars,
                text_idx,
                ngram_counts * (char_offsets[starts + n] - char_offsets[starts]),
            )
            metrics[f"top_{n}gram_share"] = np.minimum(
                top_ngram_chars / char_denominator, 1
            )
    counts = {name: metrics[name].astype(np.int64) for name in _COUNT_COLUMNS}
    return to_struct_array(counts | {name: metrics[name] for name in rules.limits()})


def _compute_line_stats(
    block: TextBlock, words: Words, char_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return per-text counts of non-blank lines, duplicates of earlier ones, and word characters in the duplicates."""
    lines = block.split(_LINE_BREAK)
    line_chars = np.diff(
        char_offsets[np.searchsorted(words.starts, [lines.starts, lines.ends])], axis=0
    )[0]
    is_dup_line = is_duplicate(lines.text_no << 32 | lines.encode()[0]) & (
        line_chars > 0
    )
    return (
        lines.total(line_chars > 0),
        lines.total(is_dup_line),
        lines.total(line_chars * is_dup_line),
    )
