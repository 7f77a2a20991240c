from __future__ import annotations

import base64
import gzip
import hashlib
import shutil
import tracemalloc
import zlib
from collections import defaultdict
from pathlib import Path

import pytest

from cohortforge.llm import queries
from cohortforge.llm.warc import (
    ArchiveSettings,
    list_pages,
    read_archives,
    read_manifest,
    write_archives,
)
from cohortforge.llm.warc_files import ArchiveWriter, CorruptArchiveError, read_chunks
from cohortforge.operators.frames import literal_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    random_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def reference_listing(pages, min_revisit_bytes=0):
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append((page_id, len(payload), sha1(payload), *type_and_reference))
    return sorted(rows, key=repr)


def make_warc_record(block: bytes, *header_lines: str) -> bytes:
    return (
        "\r\n".join(
            ["WARC/1.0", *header_lines, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_payloads_round_trip_exactly(spark, tmp_path, min_revisit_bytes):
    html_bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n",
        "é" * 500,
        "é" * 501,
        random_text(1, 40_000),
    ] * 2
    pages = [
        (99 - i, f"http://a/{i} \r\nWARC-Type: x" if i % 3 else None, html)
        for i, html in enumerate(html_bodies)
    ]
    pages_df = with_conflicting_columns(
        literal_table(spark, pages, PAGES_SCHEMA),
        "payload",
        "page",
        "content",
        "original",
    )
    settings = ArchiveSettings(min_revisit_bytes, chunk_bytes=1000, archive_bytes=2000)
    chunks_df = read_archives(
        write_archives(pages_df, f"{tmp_path}/with space", settings), 333
    ).checkpoint()

    listing_df = list_pages(chunks_df)
    assert collect_sorted(
        listing_df.drop("url", "payload_record_id")
    ) == reference_listing(pages, min_revisit_bytes)
    payloads = defaultdict(bytes)
    for chunk in chunks_df.orderBy("chunk_no").collect():
        payloads[chunk.record_id] += chunk.data
        payload_prefix = payloads[chunk.record_id]
        assert len(chunk.data) <= 333 and (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payload_prefix),
            sha1(payload_prefix),
        )
    restored_html = {
        page.page_id: payloads[page.payload_record_id].decode()
        for page in listing_df.collect()
    }
    assert restored_html == {page_id: html or "" for page_id, _, html in pages}


def test_sample_page_listing_matches_reference(spark, tiny_dir):
    pages = spark.read.parquet(f"{tiny_dir}/pages.parquet").collect()
    assert collect_sorted(
        queries.archive_and_list_pages(spark, tiny_dir).drop("url", "payload_record_id")
    ) == reference_listing(pages)


def test_each_record_is_a_gzip_member_and_orphan_files_are_ignored(spark, tmp_path):
    pages = [
        (1, "http://a/", "same"),
        (1, "http://a/", "same"),
        (None, "http://b/", "same"),
    ]
    entry = write_archives(
        literal_table(spark, pages, PAGES_SCHEMA).coalesce(1), str(tmp_path)
    ).first()
    remaining = Path(entry.archive).read_bytes()
    members = []
    assert (entry.n_records, entry.n_bytes) == (3, len(remaining))
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(members) == 3
    for header, _, block in (member.partition(b"\r\n\r\n") for member in members):
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert f"Content-Length: {len(block) - 4}".encode() in header.split(b"\r\n")

    shutil.copy(entry.archive, tmp_path / "left-by-a-lost-executor.warc.gz")
    listing_df = list_pages(read_archives(read_manifest(spark, str(tmp_path))))
    expected = [(1, "response", None), (1, "response", None), (None, "revisit", 1)]
    assert (
        collect_sorted(listing_df.select("page_id", "record_type", "refers_to"))
        == expected
    )


def test_heavily_duplicated_payload_does_not_cause_task_skew(
    spark, tmp_path, like_a_cluster
):
    pages = [
        (
            page_id,
            f"http://a/{page_id}",
            "not found" if page_id % 2 else f"page {page_id // 4}",
        )
        for page_id in range(4000)
    ]
    manifest_df = write_archives(
        literal_table(spark, pages, PAGES_SCHEMA),
        str(tmp_path),
        ArchiveSettings(broadcast_bytes=0),
    )
    assert collect_sorted(
        list_pages(read_archives(manifest_df)).drop("url", "payload_record_id")
    ) == reference_listing(pages)
    assert max(entry.n_records for entry in manifest_df.collect()) < 1.3 * 4000 / 8


def test_handles_empty_input(spark, tmp_path):
    assert (
        read_archives(
            write_archives(literal_table(spark, [], PAGES_SCHEMA), str(tmp_path))
        ).collect()
        == []
    )


def test_streams_large_record_with_bounded_memory(tmp_path):
    archive_path = str(tmp_path / "huge.warc.gz")
    megabyte = bytes(2**20)
    tracemalloc.start()
    writer = ArchiveWriter(archive_path, 1)
    writer.begin({"WARC-Type": "resource", "Content-Length": 64 * len(megabyte)})
    for _ in range(64):
        writer.write(megabyte)
    writer.end()
    writer.close()
    bytes_read = max(chunk.bytes_so_far for chunk in read_chunks(archive_path, 2**16))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == 64 * 2**20 and peak_bytes < 2 * 2**20


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reads_third_party_archives(tmp_path, pack):
    warcinfo_record = make_warc_record(
        b"software: other", "WARC-Type: warcinfo", "WARC-Filename: a", "\tb"
    )
    response_headers = (
        "WARC-Type: response",
        "Content-Type: application/http;msgtype=response",
    )
    (tmp_path / "a").write_bytes(
        pack(
            warcinfo_record
            + make_warc_record(b"HTTP/1.0 200 OK\n\nbody", *response_headers)
        )
    )
    warcinfo_chunk, response_chunk = read_chunks(f"file:{tmp_path}/a", 100)
    assert (warcinfo_chunk.data, warcinfo_chunk.headers["warc-filename"]) == (
        b"software: other",
        "a b",
    )
    assert (response_chunk.http_header, response_chunk.data) == (
        b"HTTP/1.0 200 OK\n\n",
        b"body",
    )


# These archives are corrupted on purpose.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (make_warc_record(b"0123456789")[:-9], "cut short"),
        (
            make_warc_record(
                b"x", "WARC-Type: resource", f"WARC-Payload-Digest: sha1:{sha1(b'y')}"
            ),
            "digest",
        ),
        (b"WARC/1.1\r\n\r\n", "length"),
        (b"<html>", "should start"),
    ],
)
def test_raises_on_corrupt_archive(tmp_path, content, complaint):
    (tmp_path / "a").write_bytes(content)
    with pytest.raises(CorruptArchiveError, match=complaint):
        list(read_chunks(str(tmp_path / "a"), 4))
