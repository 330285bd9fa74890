"""Batch text encoding with the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, lru_cache, partial, reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from shoptrail.llm.arrays import to_binary_column, from_binary_column, counts_to_offsets
from shoptrail.llm.text import split_batches, join_hashes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
REMEMBERED_PIECES = 1 << 20
# A piece is cached only if it is shorter than _KEY_BYTES and encodes to at most _MOST_IDS tokens.
_KEY_BYTES, _MOST_IDS = 24, 11
_BYTES_PER_CALL = 1 << 15


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition to send to executors. Defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    ).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the per-process encoder for a definition, so that its cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """A caching encoder that exactly matches ``Tokenizer.encode`` without added special tokens, padding or truncation.

    A byte-level tokenizer never merges a non-whitespace character with the whitespace after it, so texts are split
    into pieces at those boundaries and only cache misses are tokenized. Other tokenizers receive whole texts.

    The cache is fixed-size and direct-mapped: each piece hashes to one slot and evicts any previous entry.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(definition)
        self._cuts_are_safe = _supports_wordwise_encoding(config)
        self._tokens_are_bytes = (config["decoder"] or {}).get("type") == "ByteLevel"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.dtype = np.dtype(
            "<u2" if max(self.tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        entry_dtype = [
            ("key", "<u8", _KEY_BYTES // 8),
            ("count", self.dtype),
            ("ids", self.dtype, _MOST_IDS),
        ]
        self._memory = np.zeros(REMEMBERED_PIECES, entry_dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text. Texts must not be null."""
        content, text_offsets = from_binary_column(texts, np.uint8)
        is_boundary = np.zeros(len(content) + 1, dtype=bool)
        is_boundary[text_offsets] = True
        if self._cuts_are_safe:
            is_boundary[_find_word_boundaries(content)] = True
        boundaries = np.flatnonzero(is_boundary)

        pieces = to_binary_column(content, boundaries).dictionary_encode()
        ids, piece_offsets = from_binary_column(
            self._ids_of(pieces.dictionary).take(pieces.indices), self.dtype
        )
        return ids, piece_offsets[np.searchsorted(boundaries, text_offsets)]

    def decoder(self, ids: np.ndarray) -> Callable[[Iterable[Sequence[int]]], str]:
        """Return a function that decodes spans of ``ids`` into one concatenated string, including special tokens.

        Byte-level tokens are resolved with a single vectorized table lookup.
        """
        if not self._tokens_are_bytes:
            decode = partial(self.tokenizer.decode, skip_special_tokens=False)
            return lambda spans: decode(
                [token for start, end in spans for token in ids[start:end].tolist()]
            )
        data, offsets = from_binary_column(self._token_bytes.take(ids), np.uint8)
        return lambda spans: b"".join(
            data[offsets[i] : offsets[j]] for i, j in spans
        ).decode(errors="replace")

    @cached_property
    def _token_bytes(self) -> pa.Array:
        # The vocabulary maps printable bytes to their Latin-1 characters and the rest to code points from U+0100.
        unprintable = dict(
            enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], start=0x100)
        )
        vocabulary = self.tokenizer.get_vocab()
        added = self.tokenizer.get_added_tokens_decoder()
        table = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            table[token_id] = (
                token.encode()
                if token_id in added
                else token.translate(unprintable).encode("latin-1")
            )
        return pa.array(table, pa.large_binary())

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids for an array of distinct pieces, encoding any cache misses."""
        keys = _build_piece_keys(pieces)
        slots = (reduce(join_hashes, keys.T) % np.uint64(len(self._memory))).astype(
            np.intp
        )
        entries = self._memory.take(slots)
        is_miss = (entries["key"] != keys).any(axis=1)
        counts = np.where(is_miss, 0, entries["count"])
        cached_ids = to_binary_column(
            entries["ids"][np.arange(_MOST_IDS) < counts[:, None]],
            counts_to_offsets(counts),
        )

        miss_batches = split_batches(
            [pa.record_batch({"piece": pieces.filter(is_miss)})],
            "piece",
            _BYTES_PER_CALL,
        )
        all_ids = pa.concat_arrays(
            [cached_ids, *(self._encode_each(batch["piece"]) for batch in miss_batches)]
        )
        self._remember(slots[is_miss], keys[is_miss], all_ids[len(pieces) :])
        return all_ids.take(
            np.where(
                is_miss, len(pieces) + np.cumsum(is_miss) - 1, np.arange(len(pieces))
            )
        )

    def _remember(self, slots: np.ndarray, keys: np.ndarray, encoded: pa.Array) -> None:
        ids, offsets = from_binary_column(encoded, self.dtype)
        entries = np.empty(len(slots), self._memory.dtype)
        counts = np.diff(offsets)
        entries["key"], entries["count"], entries["ids"] = (
            keys,
            counts,
            _pad_rows(ids, offsets, _MOST_IDS),
        )
        is_cacheable = (keys.view(np.uint8)[:, -1] < _KEY_BYTES) & (counts <= _MOST_IDS)
        self._memory.put(slots[is_cacheable], entries[is_cacheable])

    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        texts = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        ids = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return to_binary_column(
            np.fromiter(chain.from_iterable(ids), self.dtype),
            counts_to_offsets(list(map(len, ids))),
        )


def _pad_rows(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Convert the slices between consecutive offsets to fixed-width rows, truncating or zero-padding as needed."""
    windows = sliding_window_view(np.pad(values, (0, width)), width)
    return windows[offsets[:-1]] * (np.arange(width) < np.diff(offsets)[:, None])


def _build_piece_keys(pieces: pa.Array) -> np.ndarray:
    """Pack each piece's prefix and length into a cache key of uint64 values. Keys of short pieces never collide."""
    content, offsets = from_binary_column(pieces, np.uint8)
    keys = _pad_rows(content, offsets, _KEY_BYTES)
    keys[:, -1] = np.minimum(np.diff(offsets), _KEY_BYTES)
    return keys.view("<u8")


def _supports_wordwise_encoding(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("dropout")
        and all(
            tok["content"].split() == [tok["content"]] and not tok["rstrip"]
            for tok in definition["added_tokens"]
        )
    )


def _find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces and newlines that follow a character whose UTF-8 lead byte rules out whitespace."""
    offsets = np.flatnonzero((content == ord(" ")) | (content == ord("\n")))
    prev1, prev2, prev3 = (
        content.take(offsets - lag, mode="wrap") for lag in (1, 2, 3)
    )
    is_ascii = (prev1 > 0x20) & (prev1 < 0x80)
    is_two_byte = (prev2 > 0xC2) & (prev2 < 0xE0)
    return offsets[
        is_ascii | is_two_byte | (prev3 == 0xE0) | (prev3 > 0xE3) & (prev3 < 0xF0)
    ]
