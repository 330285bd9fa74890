"""Generate fuzzy hash keys for 64-bit fingerprints using the binary Golay code.

The (23, 12) Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords,
its nearest codeword. A word's nearby codewords are those nearest to the word itself and to its 23 one-bit neighbours,
either one or six in total. For two words at distance 1, each word's nearby codewords include the other's nearest.
Two words at distance 2 share a nearby codeword: the one nearest to a word between them.

Each fingerprint is split into three segments. By the pigeonhole principle, up to four differing bits leave two
cases, each covered by its own family of keys:

* No segment differs by more than two bits. Then two segments differ by at most one, or one is equal, so the fingerprints
  share a triple of nearby codewords that includes a nearest codeword of each. These keys have 36 bits.
* One segment differs by three or more bits. Then another is equal and the third differs by at most one, so the
  fingerprints share an exact segment and a codeword. These keys have 33 or 34 bits.
"""

from functools import cache
from itertools import combinations, permutations, product

import numpy as np

MAX_DISTANCE = 4

_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_MAX_NEARBY_CODEWORDS = 6
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_FAMILY_SHIFT = 3 * _INDEX_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the error patterns of its nearby codewords, nearest first and padded with -1."""
    error_patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_WORD_BITS), weight)
    ]
    table = [[] for _ in range(1 << _CHECK_BITS)]
    for pattern, syndrome in zip(
        error_patterns, _compute_syndromes(np.array(error_patterns))
    ):
        table[syndrome].append(pattern)
    return np.array([row + [-1] * (_MAX_NEARBY_CODEWORDS - len(row)) for row in table])


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return one row of nearby codeword indices per 23-bit word, nearest first and padded with -1."""
    error_patterns = _build_correction_table()[_compute_syndromes(words)]
    return np.where(
        error_patterns < 0, -1, (words[:, None] ^ error_patterns) >> _CHECK_BITS
    )


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return about 90 keys per signed 64-bit fingerprint, along with each key's fingerprint index.

    Fingerprints within ``MAX_DISTANCE`` bits always share a key, and each fingerprint's keys are distinct.
    """
    segments = [
        fingerprints >> offset & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    nearby = [find_nearby_codewords(segment) for segment in segments]
    # Missing codewords are -1, so any key built from one is negative.
    first, second, third = np.array(
        [
            triple
            for triple in product(range(_MAX_NEARBY_CODEWORDS), repeat=3)
            if 0 in triple
        ]
    ).T
    families = [
        nearby[0][:, first] << 2 * _INDEX_BITS
        | nearby[1][:, second] << _INDEX_BITS
        | nearby[2][:, third]
    ]
    for family, (exact_index, fuzzy_index) in enumerate(
        permutations(range(3), 2), start=1
    ):
        # Exactly one of two words at distance 1 has even Hamming weight, and it needs only its nearest codeword.
        is_even = np.bitwise_count(segments[fuzzy_index])[:, None] % 2 == 0
        codewords = np.where(
            is_even & (np.arange(_MAX_NEARBY_CODEWORDS) > 0), -1, nearby[fuzzy_index]
        )
        families.append(
            family << _FAMILY_SHIFT
            | segments[exact_index][:, None] << _INDEX_BITS
            | codewords
        )
    keys = np.hstack(families)
    return keys[keys >= 0], np.nonzero(keys >= 0)[0]
