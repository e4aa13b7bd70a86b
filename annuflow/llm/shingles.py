"""Word shingles of whole texts as sorted hash arrays."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words per shingle.
SIZE = 5

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct five-word shingles.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A text of one to four words is
    one shingle; a null text or one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SIZE, len(codes))
    mixed = np.full(len(codes) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ codes[i : i + len(mixed)]) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)
