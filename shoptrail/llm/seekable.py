"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table and any metadata notes are skippable frames, so ``zstd -d`` can decompress a whole file, while a
format-aware reader can fetch and verify individual frames. Tasks access the files through Arrow filesystems: local
or mounted directories, HDFS, S3 and GCS.
"""

import re
import struct
from typing import Self

import numpy as np
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext

from shoptrail.llm.arrays import counts_to_offsets

# Magic numbers and binary layouts of the format.
_NOTE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype(
    [("stored_size", "<u4"), ("size", "<u4"), ("checksum", "<u4")]
)


class CorruptFileError(OSError):
    """Raised when a file's contents don't match its seek table or headers."""


def task_file_name(sequence: int, suffix: str) -> str:
    """Return the name of the current task's next output file. Names sort by partition, then by ``sequence``.

    Names include the task attempt id, so a failed or speculative attempt never overwrites the successful attempt's
    files. Only the index that Spark commits identifies the successful attempt.
    """
    context = TaskContext.get()
    return f"part-{context.partitionId():07}-{sequence:05}-{context.taskAttemptId()}{suffix}"


class FrameWriter:
    """Context manager that writes frames to a new file and appends the seek table on a clean exit."""

    def __init__(self, uri: str, level: int = 3):
        filesystem, path = _locate(uri)
        self._stream = filesystem.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        )
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[tuple[int, int, int]] = []
        self.size = 0

    def write(self, content: bytes) -> int:
        """Append a frame and return its index."""
        return self._append(self._compressor.compress(content), content)

    def write_note(self, metadata: bytes) -> int:
        """Append a skippable frame, which standard decompressors ignore. Its payload has its own checksum."""
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        return self._append(
            _SKIPPABLE_HEADER.pack(_NOTE_MAGIC, len(compressed)) + compressed, b""
        )

    def _append(self, frame: bytes, content: bytes) -> int:
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))
        self.size += len(frame)
        return len(self._entries) - 1

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, *_) -> None:
        with self._stream:
            if exc_type is None:
                footer = _FOOTER.pack(len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
                seek_table = (
                    np.array(self._entries, dtype=_SEEK_ENTRY_DTYPE).tobytes() + footer
                )
                self._stream.write(
                    _SKIPPABLE_HEADER.pack(_SEEK_TABLE_MAGIC, len(seek_table))
                    + seek_table
                )


class FrameReader:
    """Reads individual frames from a file by index."""

    def __init__(self, uri: str):
        filesystem, path = _locate(uri)
        self._uri = uri
        self._file = filesystem.open_input_file(path)
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = self._seek_table()
        self._offsets = counts_to_offsets(self._entries["stored_size"])

    def __len__(self) -> int:
        return len(self._entries)

    def read(self, frame_index: int) -> bytes:
        """Return a frame's content after verifying its size and checksum against the seek table."""
        content = self._decompress(frame_index, skip=0)
        if (len(content), _checksum(content)) != self._entries[frame_index].item()[1:]:
            raise CorruptFileError(
                f"frame {frame_index} of {self._uri} fails its checksum"
            )
        return content

    def read_note(self, frame_index: int) -> bytes:
        return self._decompress(frame_index, skip=_SKIPPABLE_HEADER.size)

    def _decompress(self, frame_index: int, skip: int) -> bytes:
        start = self._offsets[frame_index] + skip
        end = self._offsets[frame_index + 1]
        try:
            return self._decompressor.decompress(self._file.read_at(end - start, start))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} of {self._uri} is damaged"
            ) from error

    def _seek_table(self) -> np.ndarray:
        table_end = self._file.size() - _FOOTER.size
        if table_end >= 0:
            num_frames, flags, magic = _FOOTER.unpack(
                self._file.read_at(_FOOTER.size, table_end)
            )
            table_size = num_frames * _SEEK_ENTRY_DTYPE.itemsize
            if (flags, magic) == (
                _CHECKSUM_FLAG,
                _FOOTER_MAGIC,
            ) and table_size <= table_end:
                return np.frombuffer(
                    self._file.read_at(table_size, table_end - table_size),
                    dtype=_SEEK_ENTRY_DTYPE,
                )
        self._file.close()
        raise CorruptFileError(
            f"{self._uri} doesn't end in a seek table with checksums"
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _locate(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
