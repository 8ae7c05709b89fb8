"""Nearby codewords of the binary Golay code, used as keys for fuzzy matching.

The code has 4,096 codewords of 23 bits, and every 23-bit word lies within three bits of
exactly one of them. Two words that differ in at most two bits have a word halfway between
them, whose codeword lies within four bits of both. So such words always share one of
their codewords within four bits, and a word has at most six of those.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

BITS = 23
KEYS = 6

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the code.
_GENERATOR = 0b110001110101


def _remainder(word: int) -> int:
    for shift in range(BITS - 12, -1, -1):
        if word >> (shift + 11) & 1:
            word ^= _GENERATOR << shift
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the upper and lower word parts, and error patterns by remainder."""
    upper = np.array([_remainder(i << 12) for i in range(1 << 11)], dtype=np.int32)
    lower = np.array([_remainder(i) for i in range(1 << 12)], dtype=np.int32)
    errors: dict[int, list[int]] = {}
    for weight in range(5):
        for bits in combinations(range(BITS), weight):
            error = sum(1 << bit for bit in bits)
            errors.setdefault(int(upper[error >> 12] ^ lower[error & 0xFFF]), []).append(error)
    # A remainder with fewer patterns repeats its first one.
    padded = [errors[r] + errors[r][:1] * (KEYS - len(errors[r])) for r in range(1 << 11)]
    return upper, lower, np.array(padded, dtype=np.int32)


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Numbers (0 to 4095) of the codewords within four bits of each word, one row a word.

    A row has six entries; a word with a single codeword nearby repeats it.
    """
    upper, lower, errors = _tables()
    words = words.astype(np.int32)
    return (words[:, None] ^ errors[upper[words >> 12] ^ lower[words & 0xFFF]]) >> 11
