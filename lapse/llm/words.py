"""Words of a text, taken from its UTF-8 bytes.

Bytes are used because their translation tables and splitting touch ASCII characters only
and keep every offset in place.
"""

from __future__ import annotations

import re

import numpy as np

#: A-Z become a-z; ASCII characters other than digits and letters become spaces.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))

#: Second and later bytes of characters beyond ASCII.
CONTINUATION = bytes(range(0x80, 0xC0))

_FOLDED_WORD = re.compile(rb"[^ ]+")


def folded_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and of characters beyond ASCII."""
    return text.translate(FOLD).split()


def folded_word_spans(text: bytes) -> np.ndarray:
    """Start and end byte of each folded word, one row per word."""
    found = [m.span() for m in _FOLDED_WORD.finditer(text.translate(FOLD))]
    return np.array(found, dtype=np.int64).reshape(-1, 2)


def characters_before(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """The character offsets that belong to these byte offsets."""
    data = np.frombuffer(text, dtype=np.uint8)
    begins = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return begins[byte_offsets]
