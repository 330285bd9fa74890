"""Test WARC archives: round trips, revisit records and random access. All pages are synthetic."""

import base64
import datetime as dt
import hashlib
from pathlib import Path

import pytest
import zstandard

from shoptrail.llm import jobs
from shoptrail.llm.warc import WarcArchive
from tests.llm.corpus import corpus_table, generate_prose
from tests.support import assert_same_rows, collect_sorted_rows, read_stored_rows

FORGED_HEADER_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
PAGES = [
    *(
        (
            page_id,
            f"https://example.org/{page_id}",
            "<p>copy</p>" if page_id % 3 == 0 else generate_prose(page_id, 80),
        )
        for page_id in range(1, 31)
    ),
    (40, None, None),
    (41, "", ""),
    (42, "https://example.org/a b\r\nWARC-Type: é", FORGED_HEADER_PAYLOAD),
    (43, "https://example.org/long", generate_prose(0, 40_000)),
    *[(44, "https://example.org/twice", "twice")] * 2,
    (None, "https://example.org/nameless", "twice"),
]


def reference_records(pages: list[tuple], min_bytes: int = 0) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(row for row in payloads if row[0] is not None)
    }
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if page_id == max_id_by_payload[payload] or len(payload) < min_bytes
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in payloads
    ]


@pytest.mark.parametrize("min_bytes", [0, 6])
def test_records_round_trip_and_duplicates_refer_to_max_page_id(
    spark, folder, at_scale, min_bytes
):
    archive = WarcArchive(folder)
    archive.write(
        corpus_table(spark, "pages", PAGES),
        min_revisit_bytes=min_bytes,
        frame_bytes=2000,
        file_bytes=1500,
    )
    records = archive.scan().collect()
    summary = [
        (
            row.page_id,
            row.payload_bytes,
            row.payload_digest,
            row.record_type,
            row.refers_to,
        )
        for row in records
    ]
    assert_same_rows(summary, reference_records(PAGES, min_bytes))
    payloads = {row.record_id: row.payload for row in records}
    restored = [
        (row.page_id, bytes(payloads[row.refers_to_record or row.record_id]).decode())
        for row in records
    ]
    assert_same_rows(restored, [(page_id, html or "") for page_id, _, html in PAGES])
    urls = {row.page_id: row.url for row in records}
    assert (urls[40], urls[41], urls[42]) == (
        "about:blank",
        "",
        "https://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9",
    )


def test_files_are_standard_warc_and_support_random_access(spark, folder):
    archive = WarcArchive(folder)
    captured_at = dt.datetime(2020, 1, 2, 3, tzinfo=dt.UTC)
    archive.write(
        corpus_table(spark, "pages", PAGES[:30]).coalesce(1),
        captured_at,
        frame_bytes=3000,
    )
    [file] = (Path(folder.path) / "files").iterdir()
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(file.read_bytes(), read_across_frames=True)
        .read()
    )
    assert content.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and content.endswith(b"</p>\r\n\r\n")
    assert (
        content.count(b"\r\nWARC-Date: 2020-01-02T03:00:00Z\r\n") == 30
        and content.count(b"<p>copy</p>") == 1
    )

    index_entries = archive.index().where("offset > 0 AND frame IN (1, 3)")
    expected = collect_sorted_rows(
        archive.scan().join(index_entries, "record_id", "left_semi")
    )
    assert (
        collect_sorted_rows(archive.fetch(index_entries)) == expected
        and len(expected) > 2
    )


def test_empty_table(spark, folder):
    WarcArchive(folder).write(corpus_table(spark, "pages", []))
    assert WarcArchive(folder).scan().isEmpty()


def test_job_exports_every_page(spark, sample):
    pages = [tuple(row.values()) for row in read_stored_rows(sample, "pages")]
    assert_same_rows(
        collect_sorted_rows(jobs.warc_export(spark, sample).drop("record_id")),
        reference_records(pages),
    )
