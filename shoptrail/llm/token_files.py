"""Store training token ids in seekable Zstandard files, with one frame per document.

    <folder>/files/part-*.tokens.zst   dtype metadata, document frames, doc id metadata, seek table
    <folder>/index.parquet             doc_id, file, frame, n_tokens

Reading the indexed files in filename order yields the documents in ascending id order.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from shoptrail.llm.seekable import FrameReader, FrameWriter, task_file_name
from shoptrail.llm.tasks import map_batches
from shoptrail.llm.text import split_batches, chunk_by_size, encode_utf8
from shoptrail.llm.tokenizing import encoder_for, read_tokenizer
from shoptrail.session import setting, task_count
from shoptrail.sources.folders import Folder

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_DOCUMENTS_PER_FILE = 1 << 18
_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "file": pa.string(),
        "frame": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_FETCH_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": pa.binary()})


class TokenFiles:
    """A tokenized corpus stored in a folder. Reads return each document's ``ids`` as packed little-endian uint32."""

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._files = folder / "files"
        self._index_path = (folder / "index.parquet").path

    def write(
        self,
        docs: DataFrame,
        tokenizer: str | None = None,
        end_id: int = 0,
        file_bytes: int = 1 << 28,
    ) -> None:
        """Encode each ``text`` in full with the tokenizer at the given path, append ``end_id``, and write the ids.

        A null or empty text produces only ``end_id``. Rows with a duplicate ``doc_id`` are all written, ordered by
        text hash, and null ids sort first. Files roll over once they reach ``file_bytes``. Empty input produces an
        empty index, and other columns are ignored. Fails if the folder already contains an index.
        """
        self._files.create()
        write_files = partial(
            _write_files,
            self._files.uri(),
            read_tokenizer(tokenizer),
            end_id,
            file_bytes,
        )
        df = docs.select(col("doc_id").cast("bigint"), encode_utf8("text"))
        # The origin column is only a salt that lets a heavily duplicated row span several range partitions.
        df = df.withColumns(
            {"digest": xxhash64("text"), "origin": spark_partition_id()}
        )
        sorted_df = df.repartitionByRange(
            "doc_id", "digest", "origin"
        ).sortWithinPartitions("doc_id", "digest")
        # The JVM and the Python worker each hold a batch off-heap. Keep it small to leave memory for the tokenizer.
        with setting(self._spark, _ARROW_BATCH_BYTES_CONF, "4m"):
            map_batches(sorted_df, write_files, _INDEX_SCHEMA).write.parquet(
                self._index_path
            )

    def index(self) -> DataFrame:
        return self._spark.read.parquet(self._index_path)

    def scan(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``."""
        sizes = self.index().groupBy("file").agg(F.sum("n_tokens").alias("size"))
        file_offsets = sizes.select(
            "file",
            (F.sum("size").over(Window.orderBy("file")) - col("size")).alias("start"),
        )
        repartitioned = file_offsets.repartition(task_count(self._spark))
        return map_batches(
            repartitioned, partial(_scan_files, self._files.uri()), _SCAN_SCHEMA
        )

    def fetch(self, doc_ids: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``ids`` for the documents in ``doc_ids``, reading only their frames."""
        entries = self.index().join(doc_ids.select("doc_id"), "doc_id", "left_semi")
        sorted_entries = entries.repartition("file").sortWithinPartitions(
            "file", "frame"
        )
        return map_batches(
            sorted_entries, partial(_fetch_frames, self._files.uri()), _FETCH_SCHEMA
        )


def _write_files(
    folder: str,
    tokenizer: str,
    end_id: int,
    file_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def tokenize_docs() -> Iterator[tuple[int | None, np.ndarray]]:
        for chunk in split_batches(batches, "text"):
            ids, offsets = encoder_for(tokenizer).encode(chunk["text"])
            yield from zip(chunk["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))

    docs = tokenize_docs()
    for file_num, first_doc in enumerate(docs):
        name, eos, index = (
            task_file_name(file_num, ".tokens.zst"),
            np.array(end_id, encoder_for(tokenizer).dtype),
            [],
        )
        with FrameWriter(f"{folder}/{name}") as writer:
            writer.write_note(
                json.dumps({"dtype": eos.dtype.str, "end_id": end_id}).encode()
            )
            for doc_id, ids in chain([first_doc], docs):
                index.append(
                    (
                        doc_id,
                        name,
                        writer.write(ids.tobytes() + eos.tobytes()),
                        len(ids) + 1,
                    )
                )
                if writer.size >= file_bytes or len(index) == _DOCUMENTS_PER_FILE:
                    break
            writer.write_note(json.dumps([doc_id for doc_id, *_ in index]).encode())
        yield pa.record_batch(list(zip(*index)), schema=_INDEX_SCHEMA)


def _read_ids(reader: FrameReader, frames: Iterable[int]) -> Iterator[np.ndarray]:
    dtype = json.loads(reader.read_note(0))["dtype"]
    return (np.frombuffer(reader.read(frame), dtype).astype("<u4") for frame in frames)


def _scan_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_docs(file: str, start: int) -> Iterator[dict]:
        with FrameReader(f"{folder}/{file}") as reader:
            last = len(reader) - 1
            for doc_id, ids in zip(
                json.loads(reader.read_note(last)),
                _read_ids(reader, range(1, last)),
                strict=True,
            ):
                yield {
                    "doc_id": doc_id,
                    "start": start,
                    "n_tokens": len(ids),
                    "ids": ids.tobytes(),
                }
                start += len(ids)

    return _to_record_batches(
        (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in read_docs(**file)
        ),
        _SCAN_SCHEMA,
    )


def _fetch_frames(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_docs(file: str, entries: list[dict]) -> Iterator[dict]:
        with FrameReader(f"{folder}/{file}") as reader:
            for entry, ids in zip(
                entries, _read_ids(reader, map(itemgetter("frame"), entries))
            ):
                yield {"doc_id": entry["doc_id"], "ids": ids.tobytes()}

    by_file = (
        group
        for batch in batches
        for group in groupby(batch.to_pylist(), itemgetter("file"))
    )
    return _to_record_batches(
        (row for file, entries in by_file for row in read_docs(file, list(entries))),
        _FETCH_SCHEMA,
    )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(chunk, schema)
        for chunk in chunk_by_size(rows, lambda row: len(row["ids"]))
    )
