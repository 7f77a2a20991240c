"""Queries that run each operator on a full table in a corpus directory, using production settings."""

from __future__ import annotations

import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.llm import (
    decontamination,
    language_id,
    packing,
    quality_scorer,
    repetition,
    secret_scan,
    simhash,
    tokenizing,
    toxicity,
    url_filter,
    warc,
)
from cohortforge.llm.corpus import read_table
from cohortforge.operators.frames import literal_table
from cohortforge.session import get_shared_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# DuckDB reference query for ``url_verdicts``; not designed to scale.
URL_VERDICTS_SQL = f"""
WITH parts AS (SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part
               FROM pages),
     urls AS (SELECT page_id, translate(part.host, '{ascii_uppercase}', '{ascii_lowercase}') AS host, part.path AS path
              FROM parts)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(rule_verdict, 'allow') AS verdict
FROM urls LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) AS rules(rule_host, rule_path, rule_verdict)
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def held_out() -> Column:
    """Flag documents in the 25% holdout split, whose labels must not be used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark item, along with its best match."""
    documents = read_table(spark, data_dir, "documents")
    return decontamination.flag_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return repetition.check_repetition(read_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the corpus labels, excluding the holdout split."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(), "score", predicted)


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Tokenize documents and split the token ids into pieces that fit a training sequence."""
    tokenizer = tokenizing.read_tokenizer(TOKENIZER_FILE)
    return tokenizing.tokenize_and_split(
        documents,
        tokenizer,
        packing.PackingSettings().longest_piece,
        END_OF_DOCUMENT_ID,
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's training sequence, offset and token id checksum."""
    pieces = tokenize_documents(read_table(spark, data_dir, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind and verdict, their spans, and a digest of the base spans."""
    scanned = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))

    def count_findings(field: str, value: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    def format_spans(findings: Column) -> Column:
        labels = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(labels, ",")

    return scanned.select(
        "doc_id",
        *(
            count_findings("kind", pattern.name)
            for pattern in secret_scan.SECRET_PATTERNS
            if pattern.base
        ),
        F.sha2(
            format_spans(F.filter("findings", lambda finding: finding["base"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in (secret_scan.LIVE, secret_scan.WEAK, secret_scan.EXAMPLE)
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability from a weakly supervised classifier and whether it is kept."""
    documents = read_table(spark, data_dir, "documents")
    return quality_scorer.score_quality(
        documents, quality_scorer.fit_quality_model(documents)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main language, that language's share, and all its languages by descending share."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        documents, language_id.fit_language_model(documents.filter(~held_out()))
    )
    languages = F.array_join("mixture.lang", ",").alias("languages")
    return predictions.select("doc_id", held_out(), "lang_pred", "score", languages)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host as written, its path, and its verdict under ``URL_RULES``."""
    rules = literal_table(spark, URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.filter_urls(
        read_table(spark, data_dir, "pages"), rules, bare_hosts=False
    )


def archive_and_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared folder, then read them back and list the records."""
    folder = f"{get_shared_folder(spark)}/warc-{uuid.uuid4().hex}"
    manifest = warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.list_pages(warc.read_archives(manifest))
