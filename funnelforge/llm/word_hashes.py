"""64-bit hashes of words and word shingles, computed with numpy over whole texts.

Words are the runs of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _coefficients(count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_POSITION = _coefficients(4096)


def split_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words in one array, with the start and the length of each word in it."""
    array = np.frombuffer(data, dtype=np.uint8)
    solid = ~SPACE[array]
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    return array[solid], np.cumsum(lengths) - lengths, lengths


def hash_words(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One hash for each word: its bytes weighted by random odd numbers for their positions."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    longest = int(lengths.max())
    weights = _POSITION if longest <= len(_POSITION) else _coefficients(longest)
    within = np.arange(len(letters)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat((letters.astype(np.uint64) + np.uint64(1)) * weights[within], starts))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, with A-Z lower-cased.

    A text with fewer words gives one hash of its whole sequence; a NULL text or one
    without words gives none.
    """
    hashes = hash_words(*split_words((text or "").encode("utf-8", "replace").lower()))
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    weights = _POSITION[:width]
    total = np.zeros(len(hashes) - width + 1, dtype=np.uint64)
    for i in range(width):
        total += hashes[i : i + len(total)] * weights[i]
    return np.unique(mix(total + np.uint64(width)))
