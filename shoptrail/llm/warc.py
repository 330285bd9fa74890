"""Store web pages as WARC 1.1 records in seekable Zstandard files.

    <folder>/files/part-*.warc.zst   frames of several complete records each, followed by the seek table
    <folder>/index.parquet           record_id, page_id, file, frame, and offset and length within the frame

Grouping records into frames improves compression, while fetching a record only requires decompressing one small
frame. Payloads are deduplicated: duplicates are written as revisit records that refer to the original response.
"""

import base64
import datetime as dt
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, sha2, unhex

from shoptrail.llm.arrays import counts_to_offsets
from shoptrail.llm.seekable import (
    CorruptFileError,
    FrameReader,
    FrameWriter,
    task_file_name,
)
from shoptrail.llm.tasks import map_batches
from shoptrail.llm.text import split_batches, chunk_by_size, encode_utf8
from shoptrail.operators.joins import lookup_join
from shoptrail.session import task_count
from shoptrail.sources.folders import Folder
from shoptrail.sources.scratch import checkpoint_with_count

# Constants defined by the WARC 1.1 specification.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_ID, _TEXT = pa.int64(), pa.string()
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": _TEXT,
        "page_id": _ID,
        "file": _TEXT,
        "frame": _ID,
        "offset": _ID,
        "length": _ID,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": _TEXT,
        "page_id": _ID,
        "url": _TEXT,
        "record_type": _TEXT,
        "refers_to": _ID,
        "refers_to_record": _TEXT,
        "payload_bytes": _ID,
        "payload_digest": _TEXT,
        "payload": pa.binary(),
    }
)


class WarcArchive:
    """A WARC archive of web pages stored in a folder.

    Reads return ``record_id``, ``page_id``, ``url``, ``record_type``, the payload's size and base32 SHA-1 digest,
    and either the ``payload`` (for responses) or the referenced page and record ids (for revisits).
    """

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._files = folder / "files"
        self._index_path = (folder / "index.parquet").path

    def write(
        self,
        pages: DataFrame,
        captured_at: dt.datetime | None = None,
        min_revisit_bytes: int = 0,
        frame_bytes: int = 1 << 18,
        file_bytes: int = 1 << 30,
    ) -> None:
        """Write one record per row, with UTF-8 encoded ``html`` as the payload. Null becomes an empty payload.

        Among pages with an identical payload of at least ``min_revisit_bytes``, the one with the largest ``page_id``
        is stored as the response. Duplicate rows produce duplicate records with the same id. A null ``page_id``
        sorts lowest, a null ``url`` is stored as ``about:blank``, and characters not allowed in a URI are
        percent-encoded. Empty input produces an empty index, a large page produces an oversized frame, and other
        columns are ignored. Fails if the folder already contains an index.
        """
        df = pages.select(
            col("page_id").cast("bigint"), "url", encode_utf8("html").alias("payload")
        )
        # Deduplicate payloads by SHA-256, since SHA-1 collisions can be crafted.
        df = df.withColumn("identity", unhex(sha2("payload", 256)))
        originals, count = checkpoint_with_count(
            df.where(length("payload") >= min_revisit_bytes)
            .groupBy("identity")
            .agg(
                expr("max(struct(page_id, url)) AS original"),
                expr("count(*) AS copies"),
            )
            .where("copies > 1")
            .drop("copies")
        )
        date = (
            (captured_at or dt.datetime.now(dt.UTC))
            .astimezone(dt.UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        self._files.create()
        write_bundles = partial(
            _write_bundles, self._files.uri(), date, frame_bytes, file_bytes
        )
        with_originals = lookup_join(df, originals, "identity", "left", count).drop(
            "identity"
        )
        map_batches(with_originals, write_bundles, _INDEX_SCHEMA).write.parquet(
            self._index_path
        )

    def index(self) -> DataFrame:
        return self._spark.read.parquet(self._index_path)

    def scan(self) -> DataFrame:
        """Read all records in the archive, validating each payload against its digest."""
        files = (
            self.index().select("file").distinct().repartition(task_count(self._spark))
        )
        return map_batches(
            files, partial(_scan_bundles, self._files.uri()), _RECORD_SCHEMA
        )

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Return the records whose ``record_id`` is in ``record_ids``, reading only their frames."""
        entries = self.index().join(
            record_ids.select("record_id"), "record_id", "left_semi"
        )
        sorted_entries = entries.repartition("file").sortWithinPartitions(
            "file", "frame"
        )
        return map_batches(
            sorted_entries, partial(_fetch_records, self._files.uri()), _RECORD_SCHEMA
        )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(page: dict) -> str:
    return (
        "about:blank"
        if page["url"] is None
        else quote(page["url"], safe=string.punctuation)
    )


def _record_id(page: dict, digest: str) -> str:
    return uuid.uuid5(
        uuid.NAMESPACE_URL, f"{_target_uri(page)} {page['page_id']} {digest}"
    ).urn


def _format_head(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_head(content: bytes, start: int) -> tuple[dict[str, str], int]:
    end = content.index(_BLANK_LINE, start)
    return dict(
        line.split(": ", 1) for line in content[start:end].decode().split("\r\n")[1:]
    ), end + len(_BLANK_LINE)


def _format_record(page: dict, date: str) -> tuple[str, int | None, bytes]:
    """Serialize a page as a WARC record, returning the record id, page id and record bytes."""
    payload = page["payload"]
    original = page["original"]
    digest = _digest(page["payload"])
    is_revisit = original is not None and (original["page_id"], original["url"]) != (
        page["page_id"],
        page["url"],
    )
    head = _format_head(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = head if is_revisit else head + payload
    record_id = _record_id(page, digest)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_record_id(original, digest)}>",
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return (
        record_id,
        page["page_id"],
        _format_head(_VERSION, fields) + block + _BLANK_LINE,
    )


def _parse_records(content: bytes) -> Iterator[dict]:
    start = 0
    while start < len(content):
        fields, block_start = _parse_head(content, start)
        http_headers, payload_start = _parse_head(content, block_start)
        end = block_start + int(fields["Content-Length"])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = (
            content[payload_start:end] if fields["WARC-Type"] == "response" else None
        )
        if payload is not None and _digest(payload) != digest:
            raise CorruptFileError(
                f"the payload of {fields['WARC-Record-ID']} doesn't match its digest"
            )
        page_id, refers_to = (
            int(fields[key]) if key in fields else None
            for key in ("Page-ID", "Refers-To-Page-ID")
        )
        yield {
            "record_id": fields["WARC-Record-ID"].strip("<>"),
            "page_id": page_id,
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to,
            "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
            "payload_bytes": int(http_headers["Content-Length"]),
            "payload_digest": digest,
            "payload": payload,
        }
        start = end + len(_BLANK_LINE)


def _write_bundles(
    folder: str,
    date: str,
    frame_bytes: int,
    file_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        _format_record(page, date)
        for chunk in split_batches(batches, "payload")
        for page in chunk.to_pylist()
    )
    groups = chunk_by_size(records, lambda record: len(record[-1]), frame_bytes)
    for file_num, first_group in enumerate(groups):
        name = task_file_name(file_num, ".warc.zst")
        with FrameWriter(f"{folder}/{name}") as writer:
            for group in chain([first_group], groups):
                record_ids, page_ids, contents = zip(*group)
                frame, lengths = writer.write(b"".join(contents)), list(
                    map(len, contents)
                )
                location_columns = [
                    [name] * len(group),
                    [frame] * len(group),
                    counts_to_offsets(lengths)[:-1],
                    lengths,
                ]
                yield pa.record_batch(
                    [record_ids, page_ids, *location_columns], schema=_INDEX_SCHEMA
                )
                if writer.size >= file_bytes:
                    break


def _scan_bundles(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        with FrameReader(f"{folder}/{file}") as reader:
            for frame in range(len(reader)):
                yield pa.RecordBatch.from_pylist(
                    list(_parse_records(reader.read(frame))), _RECORD_SCHEMA
                )


def _fetch_records(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for file, file_entries in groupby(entries, itemgetter("file")):
        with FrameReader(f"{folder}/{file}") as reader:
            for frame, frame_entries in groupby(file_entries, itemgetter("frame")):
                content = reader.read(frame)
                data = b"".join(
                    content[entry["offset"] : entry["offset"] + entry["length"]]
                    for entry in frame_entries
                )
                yield pa.RecordBatch.from_pylist(
                    list(_parse_records(data)), _RECORD_SCHEMA
                )
