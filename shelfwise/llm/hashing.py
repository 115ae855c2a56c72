"""Hashes of all words of many texts at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from .batches import text_bytes

_RANDOM = np.random.default_rng(20240601).integers(1, 1 << 63, 257, dtype=np.uint64)
STEP = np.uint64(_RANDOM[256] | np.uint64(1))


def byte_values(in_word: Callable[[int], bool]) -> np.ndarray:
    """A random value for each byte that belongs to words, the same for A-Z as for a-z, and 0 for all others."""
    return np.array([_RANDOM[b + 32 * (65 <= b <= 90)] if in_word(b) else 0 for b in range(256)], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def hashed_words(texts: pa.Array, values_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of all texts, and the number of words of each text."""
    data, offsets = text_bytes(texts)
    values = values_of[data]
    at = np.flatnonzero(values)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    first_of_text = np.zeros(len(data) + 1, bool)
    first_of_text[offsets] = True
    new = np.empty(len(at), bool)
    new[0] = True
    new[1:] = (np.diff(at) > 1) | first_of_text[at[1:]]
    starts = np.flatnonzero(new)
    place = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
    powers = np.full(int(place.max()) + 1, STEP, np.uint64)
    powers[0] = 1
    hashes = np.add.reduceat(values[at] * np.multiply.accumulate(powers)[place], starts)
    return hashes, np.diff(np.searchsorted(at[starts], offsets))
