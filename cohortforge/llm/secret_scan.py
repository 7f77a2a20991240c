"""Secret scanning that distinguishes real credentials from widely copied example values.

Regex patterns find candidates. A value that appears across many owners and repositories is treated as an example from
documentation or a template, regardless of its entropy; a rare value is treated as a credential. Occurrences are
counted by hash, never by raw value.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cohortforge.llm.text_blocks import TextBlock, as_numpy, make_block_udf
from cohortforge.operators.frames import lookup_table
from cohortforge.session import materialize

EXAMPLE, LIVE, WEAK = "example", "live", "weak"
MASK = "[SECRET]"


class SecretPattern(NamedTuple):
    """A regex with one capture group for the value. ``base`` matches are always reported; others only when live."""

    name: str
    pattern: str
    base: bool = False


# Publicly documented credential formats, in regex syntax supported by both RE2 and Python.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        True,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{12,})", True),
    SecretPattern("hex", r"([0-9a-f]{32,})", True),
    SecretPattern(
        "provider",
        r"((?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza|npm_|hf_)[A-Za-z0-9_-]{16,})",
    ),
    SecretPattern(
        "jwt", r"\b(eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})"
    ),
    SecretPattern("bearer", r"Bearer +([A-Za-z0-9+/_.=~-]{16,})"),
    SecretPattern("url_password", r"://[A-Za-z0-9%._~+-]+:([A-Za-z0-9%._~+!$&*=-]+)@"),
    SecretPattern(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\r\n ]+)-----END [A-Z ]*PRIVATE KEY-----",
    ),
)
MIN_VALUE_CHARACTERS = 8

_COMBINED_PATTERN = "|".join(
    secret_pattern.pattern for secret_pattern in SECRET_PATTERNS
)
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "kind_no": pa.int32(),
            "kind": pa.string(),
            "base": pa.bool_(),
            "end": pa.int64(),
            "value_start": pa.int64(),
            "value_end": pa.int64(),
            "entropy": pa.float64(),
            "value_hash": pa.binary(),
        }
    )
)


@dataclass(frozen=True)
class OwnershipSettings:
    """Names of the repository and owner columns, and the thresholds for classifying candidates.

    A value is an *example* if it has at least ``example_owners`` owners and ``example_repositories`` repositories.
    Otherwise it is *live* if its entropy is at least ``live_entropy`` bits per character, and *weak* if not. Null
    owners and repositories are not counted, so documents of unknown origin never turn a credential into an example.
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_owners: int = 5
    example_repositories: int = 10
    live_entropy: float = 3.0


def scan_secrets(
    documents: DataFrame, ownership: OwnershipSettings = OwnershipSettings()
) -> DataFrame:
    """Return each input row's ``doc_id`` and its ``findings``, sorted by start offset, then ``SECRET_PATTERNS`` order.

    A finding contains its ``kind``, the ``start`` and ``end`` code point offsets of the match and of the value, the
    value's hash and entropy, its corpus-wide ``n_repositories`` and ``n_owners``, and the ``verdict``. Matches of one
    pattern are leftmost and non-overlapping. Null or empty text has no findings. Duplicate rows are each reported but
    do not increase the repository count. Other columns are ignored, and empty input gives empty output.
    """
    scanned_df = materialize(_with_candidates(documents, F.col("doc_id"), ownership))
    classified_df = _classify_candidates(
        scanned_df.where(F.size("candidates") > 0), ownership
    )
    clean_df = scanned_df.where(F.size("candidates") == 0).select(
        "carried", F.array().alias("findings")
    )
    return classified_df.union(clean_df).withColumnRenamed("carried", "doc_id")


def mask_secrets(
    documents: DataFrame, ownership: OwnershipSettings = OwnershipSettings()
) -> DataFrame:
    """Replace the value of each non-example ``scan_secrets`` finding with ``MASK``, preserving all rows and columns.

    Overlapping values are merged into one mask, and ``n_chars``, if present, is recomputed when the text changes. Only
    the few documents with candidates are materialized and shuffled; the rest are read again and passed through.
    """
    scanned_df = _with_candidates(documents, F.struct("*"), ownership)
    flagged_df = materialize(scanned_df.where(F.size("candidates") > 0))
    findings_to_mask = F.filter(
        "findings", lambda finding: finding["verdict"] != EXAMPLE
    )
    masked_df = _classify_candidates(flagged_df, ownership).withColumn(
        "text", F.arrow_udf(_mask_batch, "string")("carried.text", findings_to_mask)
    )
    row = F.col("carried").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        row = F.when(F.col("text") == F.col("carried.text"), row).otherwise(
            row.withField("n_chars", length)
        )
    return (
        scanned_df.where(F.size("candidates") == 0)
        .select("carried")
        .union(masked_df.select(row))
        .select("carried.*")
    )


def _with_candidates(
    documents: DataFrame, passthrough: Column, ownership: OwnershipSettings
) -> DataFrame:
    scanned_df = documents.select(
        passthrough.alias("carried"),
        F.col(ownership.repository).alias("repository"),
        F.col(ownership.owner).alias("owner"),
        make_block_udf(
            _find_candidates, from_arrow_type(_CANDIDATES_TYPE).simpleString()
        )("text").alias("candidates"),
    )
    return scanned_df.withColumn("row_no", F.monotonically_increasing_id())


def _classify_candidates(
    scanned_df: DataFrame, ownership: OwnershipSettings
) -> DataFrame:
    """Classify candidates into findings. Distinct counts use map-side aggregation, so hot keys do not cause skew."""
    candidates_df = scanned_df.select(
        "row_no", "repository", "owner", F.inline("candidates")
    )
    repo_counts_df = candidates_df.groupBy("value_hash", "owner").agg(
        F.count_distinct("repository").alias("n")
    )
    value_counts_df = repo_counts_df.groupBy("value_hash").agg(
        F.sum("n").alias("n_repositories"), F.count("owner").alias("n_owners")
    )

    has_many_owners = F.col("n_owners") >= ownership.example_owners
    is_example = has_many_owners & (
        F.col("n_repositories") >= ownership.example_repositories
    )
    verdict = (
        F.when(is_example, EXAMPLE)
        .when(F.col("entropy") >= ownership.live_entropy, LIVE)
        .otherwise(WEAK)
    )
    classified_df = candidates_df.join(
        lookup_table(value_counts_df), "value_hash"
    ).withColumn("verdict", verdict)
    finding = F.struct(
        *_CANDIDATES_TYPE.value_type.names, "n_repositories", "n_owners", "verdict"
    )
    reported_finding = F.when(F.col("base") | (F.col("verdict") == LIVE), finding)
    findings_df = classified_df.groupBy("row_no").agg(
        F.sort_array(F.collect_list(reported_finding)).alias("findings")
    )
    return scanned_df.join(findings_df, "row_no").select("carried", "findings")


def _find_candidates(block: TextBlock) -> pa.Array:
    """Find each text's candidate secrets. A linear-time prefilter lets most texts skip the Python regex search."""
    candidates = [()] * len(block)
    for text_idx in np.flatnonzero(
        as_numpy(pc.match_substring_regex(block.texts, _COMBINED_PATTERN))
    ):
        candidates[text_idx] = list(_iter_matches(block.texts[text_idx].as_py()))
    return pa.array(candidates, _CANDIDATES_TYPE)


def _iter_matches(text: str) -> Iterator[tuple]:
    for pattern_idx, secret_pattern in enumerate(SECRET_PATTERNS):
        for match in re.finditer(secret_pattern.pattern, text, re.ASCII):
            if len(value := match[1]) >= MIN_VALUE_CHARACTERS:
                digest = hashlib.sha256(value.encode()).digest()[:16]
                yield match.start(), pattern_idx, secret_pattern.name, secret_pattern.base, match.end(), *match.span(
                    1
                ), _entropy(
                    value
                ), digest


def _entropy(value: str) -> float:
    return sum(n * math.log2(len(value) / n) for n in Counter(value).values()) / len(
        value
    )


def _mask_batch(texts: pa.Array, findings: pa.Array) -> pa.Array:
    return pa.array(
        [
            _mask_text(text.as_py(), text_findings.as_py())
            for text, text_findings in zip(texts, findings)
        ],
        pa.string(),
    )


def _mask_text(text: str, findings: list[dict]) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (finding["value_start"], finding["value_end"]) for finding in findings
    ):
        if start >= cursor:
            parts += text[cursor:start], MASK
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
