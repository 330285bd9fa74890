"""Test token files and their frames: lossless round trips, random access and corruption handling."""

import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from shoptrail.llm import jobs, tokenizing
from shoptrail.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from shoptrail.llm.token_files import TokenFiles
from shoptrail.llm.tokenizing import Encoder, encoder_for, read_tokenizer
from tests.llm.corpus import make_document, make_edge_case_documents, generate_prose
from tests.support import assert_same_rows, collect_sorted_rows, read_stored_rows

PIECES = [
    *" \n\t\r\x1c\x85\xa0\u2003\u2028\u3000'sa1.éà中あ😀",
    "'ll",
    "  ",
    "<|endoftext|>",
]


def encode_to_lists(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def encode_to_bytes(tokenizer, text: str | None) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_to_lists(encoder_for(read_tokenizer()), texts) == expected


def test_lookup_table_decoding_matches_tokenizer(tokenizer):
    ids = np.random.default_rng(0).permutation(tokenizer.get_vocab_size())
    for token_ids in (ids, ids[:0]):
        decode = encoder_for(read_tokenizer()).decoder(token_ids)
        assert decode([(0, len(token_ids))]) == tokenizer.decode(
            token_ids.tolist(), skip_special_tokens=False
        )


@pytest.mark.parametrize("name", [tokenizing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_cache_eviction_preserves_token_ids_for_each_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 30)
    encoder = Encoder(read_tokenizer(str(Path(os.environ["TOKENIZER_DIR"]) / name)))
    for text in (generate_prose(seed % 3, 100) for seed in range(5)):
        assert encode_to_lists(encoder, [text]) == [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
        ]


def test_pieces_with_common_prefix_do_not_collide(tokenizer):
    texts = [
        char * repeats + suffix
        for char in "a😀"
        for repeats in range(27)
        for suffix in ("", "b", "\x00", "\x18")
    ]
    encoder = encoder_for(read_tokenizer())
    for text in texts * 2:
        assert encode_to_lists(encoder, [text]) == [
            tokenizer.encode(text, add_special_tokens=False).ids
        ]


def test_file_follows_seekable_format_and_isolates_corrupt_frames(tmp_path):
    path = tmp_path / "with space.zst"
    payloads = [b"first", b"", os.urandom(500)]
    with FrameWriter(path.as_uri()) as file:
        frames = [*map(file.write, payloads), file.write_note(b"note")]
    raw_bytes = bytearray(path.read_bytes())
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        bytes(raw_bytes), read_across_frames=True
    )
    assert zstd_reader.read() == b"".join(payloads)
    assert struct.unpack("<IBI", raw_bytes[-9:]) == (4, 0x80, 0x8F92EAB1)
    magic, size, _, length, checksum = struct.unpack_from(
        "<5I", raw_bytes, len(raw_bytes) - 65
    )
    assert (magic, size, length, checksum) == (
        0x184D2A5E,
        57,
        5,
        xxhash.xxh64_intdigest(b"first") % 2**32,
    )

    # Simulate corruption by flipping one bit.
    raw_bytes[200] ^= 1
    path.write_bytes(raw_bytes)
    with FrameReader(path.as_uri()) as file:
        assert (
            file.read(frames[0]),
            file.read(frames[1]),
            file.read_note(frames[3]),
        ) == (b"first", b"", b"note")
        with pytest.raises(CorruptFileError, match="frame 2"):
            file.read(frames[2])
    path.write_bytes(raw_bytes[:-1])
    with pytest.raises(CorruptFileError, match="seek table"):
        FrameReader(path.as_uri())


def test_edge_case_rows_round_trip_in_order_across_files(
    spark, documents, folder, tokenizer
):
    rows = [
        make_document(doc_id, generate_prose(doc_id, 40)) for doc_id in range(40, 0, -1)
    ] + make_edge_case_documents()
    files = TokenFiles(folder)
    files.write(documents(rows), file_bytes=2000)
    assert files.index().select("file").distinct().count() > 3
    # Simulate an orphaned file from a failed task attempt.
    (Path(folder.path) / "files" / "part-0000000-00000-0.tokens.zst.lost").write_bytes(
        b"cut off"
    )

    stored_rows = sorted(collect_sorted_rows(files.scan()), key=lambda row: row[1])
    assert_same_rows(
        [(doc_id, ids) for doc_id, *_, ids in stored_rows],
        [(doc_id, encode_to_bytes(tokenizer, text)) for doc_id, text, *_ in rows],
    )
    doc_ids, starts, lengths, payloads = zip(*stored_rows)
    assert doc_ids[0] is None and list(doc_ids[1:]) == sorted(doc_ids[1:])
    assert starts == (0, *accumulate(lengths[:-1])) and lengths == tuple(
        len(ids) // 4 for ids in payloads
    )

    requested_ids = spark.range(39, 45).toDF("doc_id")
    assert collect_sorted_rows(files.fetch(requested_ids)) == [
        (doc_id, encode_to_bytes(tokenizer, generate_prose(doc_id, 40)))
        for doc_id in (39, 40)
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        files.write(documents(rows))


def test_empty_table(documents, folder):
    TokenFiles(folder).write(documents([]))
    assert TokenFiles(folder).scan().isEmpty()


def test_job_exports_every_document(spark, sample, tokenizer):
    source = str(Path(sample).with_name("sf0.001"))
    encoded_docs = sorted(
        (row["doc_id"], encode_to_bytes(tokenizer, row["text"]))
        for row in read_stored_rows(source, "documents")
    )
    starts = accumulate((len(ids) // 4 for _, ids in encoded_docs), initial=0)
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded_docs, starts)
    ]
    assert collect_sorted_rows(jobs.token_export(spark, source)) == expected
