"""Read and write web archives as a chunked table, with one row per record and chunk number.

Payloads are streamed between Spark and the files one chunk at a time with an incremental digest, so memory use is
bounded by the chunk size for any record. Identical payloads are stored once; duplicates become revisit records.

Each task attempt writes uniquely named files, and only those of the committed attempt are listed in the manifest.
Readers follow the manifest, so a lost executor cannot cause duplicate or partial records.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortforge.llm.warc_files import (
    ArchiveWriter,
    CorruptArchiveError,
    base32,
    read_chunks,
)
from cohortforge.operators.frames import MAX_BROADCAST_BYTES, lookup_table

CHUNK_BYTES = 2**16

_MANIFEST_SCHEMA = "archive string, n_records bigint, n_bytes bigint"
_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_header": pa.binary(),
    }
)
_BATCH_BYTES = 2**23
# Duplicates of a payload are salted across this many buckets to avoid join skew.
_N_SALT_BUCKETS = 4096
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. Files roll over at ``archive_bytes`` compressed bytes.
    The lookup table of duplicate payloads is broadcast up to ``broadcast_bytes``; above that, pages are shuffled once.
    """

    min_revisit_bytes: int = 0
    chunk_bytes: int = CHUNK_BYTES
    archive_bytes: int = 2**28
    gzip_level: int = 1
    broadcast_bytes: int = MAX_BROADCAST_BYTES


def write_archives(
    pages: DataFrame,
    folder: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``pages`` into the new ``folder``; return the manifest, which is stored there too.

    The payload is ``html`` in UTF-8, or empty if null. Among identical payloads, the page with the lowest ``page_id``
    (nulls last) becomes the response, with ties broken by the lowest ``url``. Duplicate rows produce identical records.
    A null URL is written as about:blank. Other columns are ignored, and an empty table produces no archive.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    chunks = _split_into_chunks(
        _deduplicate_payloads(pages, settings), settings.chunk_bytes
    )
    chunks.mapInArrow(
        partial(_write_partition, folder, date, settings), _MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archives that ``write_archives`` committed to a folder, with their record and byte counts."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the WARC files in the ``archive`` column, from any writer, into a chunk table. Skip nulls and duplicates.

    Each row has ``archive``, ``record_id``, a zero-based ``chunk_no``, ``data``, and the payload's ``bytes_so_far`` and
    ``digest_so_far``. The ``is_last`` row also has the record's ``headers``, keyed by lowercase name, and its
    ``http_header``. Each task streams one file at a time. A corrupt archive fails the job with an error naming it.
    """
    files = archives.select("archive").dropna().distinct()
    repartitioned_df = files.repartition(max(files.count(), 1))
    return repartitioned_df.mapInArrow(
        partial(_read_partition, chunk_bytes), from_arrow_schema(_CHUNK_SCHEMA)
    )


def list_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record in a chunk table, without a shuffle.

    Payload length and digest come from the bytes read for a response, and from the headers for a revisit.
    ``payload_record_id`` identifies the record whose chunks hold the payload.
    """

    def get_header(name: str) -> Column:
        return F.col("headers")[name]

    is_revisit = get_header("warc-type") == "revisit"
    declared_digest = F.substring_index(get_header("warc-payload-digest"), ":", -1)
    declared_bytes = get_header("payload-length").try_cast("bigint")
    return chunks.where(
        F.col("is_last") & get_header("warc-type").isin("response", "revisit")
    ).select(
        get_header("page-id").try_cast("bigint").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.col("bytes_so_far"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.col("digest_so_far"))
        .alias("payload_digest"),
        get_header("warc-type").alias("record_type"),
        get_header("refers-to-page-id").try_cast("bigint").alias("refers_to"),
        get_header("warc-target-uri").alias("url"),
        F.when(is_revisit, get_header("warc-refers-to"))
        .otherwise(F.col("record_id"))
        .alias("payload_record_id"),
    )


def _deduplicate_payloads(pages: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Return each ``page`` with its ``payload`` and, for a revisit, the ``original`` page."""
    page = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url").alias(
        "page"
    )
    payloads = pages.select(
        page, F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    )
    # WARC headers use SHA-1, which is vulnerable to collision attacks, so deduplicate on SHA-256.
    join_keys = {
        "content": F.unhex(F.sha2("payload", 256)),
        "salt": F.pmod(F.xxhash64("page"), F.lit(_N_SALT_BUCKETS)),
    }
    keyed_df = payloads.withColumns(join_keys)
    salted_groups = keyed_df.where(
        F.length("payload") >= settings.min_revisit_bytes
    ).groupBy(*join_keys)
    bucket_bounds = salted_groups.agg(
        F.min("page").alias("first"), F.max("page").alias("last")
    )
    with_original_df = bucket_bounds.withColumn(
        "original", F.min("first").over(Window.partitionBy("content"))
    )
    duplicates_df = with_original_df.where("last != original").select(
        *join_keys, "original"
    )
    joined_df = keyed_df.join(
        lookup_table(duplicates_df, settings.broadcast_bytes, "shuffle_hash"),
        list(join_keys),
        "left",
    )
    return joined_df.select(
        "page", "payload", F.nullif("original", "page").alias("original")
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode each record into consecutive chunk rows, with ``heading`` on the first. A revisit is one empty chunk."""
    with_metadata_df = records.withColumns(
        {"n_bytes": F.length("payload"), "digest": F.unhex(F.sha1("payload"))}
    )
    n_stored = "IF(original IS NULL, n_bytes, 0)"
    offsets_df = with_metadata_df.selectExpr(
        "*",
        f"explode(sequence(0, greatest({n_stored} - 1, 0), {chunk_bytes})) AS start",
    )
    return offsets_df.selectExpr(
        "IF(start = 0, struct(page, original, n_bytes, digest), NULL) AS heading",
        f"substring(payload, start + 1, least({n_stored}, {chunk_bytes})) AS data",
        f"{n_stored} - start <= {chunk_bytes} AS is_last",
    )


def _write_partition(
    folder: str, date: str, settings: ArchiveSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    archive = None

    def close_archive() -> pa.RecordBatch:
        archive.close()
        manifest_entry = {
            "archive": archive.location,
            "n_records": archive.n_records,
            "n_bytes": archive.n_bytes,
        }
        return pa.RecordBatch.from_pylist([manifest_entry])

    for batch in batches:
        for metadata, data, is_last in zip(
            batch["heading"].to_pylist(), batch["data"], batch["is_last"].to_pylist()
        ):
            if metadata:
                archive = archive or ArchiveWriter(
                    f"{folder}/{uuid.uuid4().hex}.warc.gz", settings.gzip_level
                )
                _begin_record(archive, date, **metadata)
            archive.write(data.as_buffer())
            if is_last:
                archive.end()
                if archive.n_bytes >= settings.archive_bytes:
                    yield close_archive()
                    archive = None
    if archive:
        yield close_archive()


def _begin_record(
    archive: ArchiveWriter,
    date: str,
    page: dict,
    original: dict | None,
    n_bytes: int,
    digest: bytes,
) -> None:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base32(digest)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if original else n_bytes),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
            "Payload-Length": n_bytes,
        }
    archive.begin(headers)
    archive.write(http_header.encode())


def _record_id(page: dict, digest: bytes) -> str:
    """Build a deterministic record id, so that a revisit can reference a record written by another task."""
    id_hash = hashlib.sha1(
        repr((page["page_id"], page["url"])).encode() + digest
    ).digest()
    return f"<{uuid.UUID(bytes=id_hash[:16], version=5).urn}>"


def _target_uri(page: dict) -> str:
    return _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _read_partition(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for archive in (name for batch in batches for name in batch["archive"].to_pylist()):
        rows, n_bytes = [], 0
        try:
            for chunk in read_chunks(archive, chunk_bytes):
                rows.append((archive, *chunk))
                n_bytes += len(chunk.data) + 1000
                if n_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_CHUNK_SCHEMA)
                    rows, n_bytes = [], 0
        except (CorruptArchiveError, OSError) as error:
            raise CorruptArchiveError(f"{archive} cannot be read: {error}") from error
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_CHUNK_SCHEMA)
