"""Words of texts, as bytes, and fast hashes of runs of words.

A word is a run of characters other than the ASCII white-space characters
(space, tab, newline, vertical tab, form feed, carriage return), which is what
``bytes.split()`` yields on UTF-8 text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def raw_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; a null text counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    boxed = np.empty(len(words), object)
    boxed[:] = words
    return pd.util.hash_array(boxed, categorize=False)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive words.

    Equal runs have equal hashes; unequal runs rarely do, so callers compare
    the words themselves before they rely on a match.
    """
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    mixed = hashes[:count].copy()
    for shift in range(1, length):
        mixed *= _STEP
        mixed += hashes[shift:shift + count]
    mixed ^= mixed >> _HALF
    mixed *= _MIX
    mixed ^= mixed >> _HALF
    return mixed


def row_values(column: pa.Array) -> list[np.ndarray]:
    """The numbers of each row of a list column; a null list counts as empty."""
    offsets = column.offsets.to_numpy()
    flat = column.values.to_numpy(zero_copy_only=False)
    return [flat[start:end] for start, end in zip(offsets[:-1], offsets[1:])]
