"""Words and hashes of many texts at once, as numpy arrays.

A word is a maximal run of characters other than space and the control
characters 9 to 13.  Texts come as one UTF-8 buffer with offsets, the way
Arrow stores a string column, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken together up to this many bytes; a longer text goes alone.
CHUNK_BYTES = 4 << 20
_BLOCK_WORDS = 1 << 17

_GAP = np.zeros(256, bool)
_GAP[[*range(9, 14), 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """The words of some texts: row of the text, first byte, end byte, hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = 0xD1342543DE82EF95
_BACK = pow(_STEP, -1, 1 << 64)
PLACES = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, end row, bytes, offsets); nulls are empty."""
    texts = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(at, at[first] + CHUNK_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield first, end, raw[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find and hash every word of the texts; ``lower`` folds A-Z first."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    gap = _GAP[data]
    before = np.empty_like(gap)
    before[0], before[1:] = True, gap[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after = np.empty_like(gap)
    after[-1], after[:-1] = True, gap[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    start = np.flatnonzero(~gap & before)
    end = np.flatnonzero(~gap & after) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    hashes = np.empty(len(start), np.uint64)
    for w in range(0, len(start), _BLOCK_WORDS):
        s, e = start[w : w + _BLOCK_WORDS], end[w : w + _BLOCK_WORDS]
        block = data[s[0] : e[-1]]
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE[_LOWER[block] if lower else block] * _powers(_BACK, len(block)), out=total[1:])
        word = (total[e - s[0]] - total[s - s[0]]) * _powers(_STEP, len(block))[s - s[0]]
        hashes[w : w + _BLOCK_WORDS] = mix(word + (e - s).astype(np.uint64))
    return Words(row, start, end, hashes)


def runs(hashes: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """Hash of the ``length`` words from each position on (positions that have them)."""
    n = max(0, len(hashes) - length + 1)
    total = np.full(n, salt, np.uint64)
    for k in range(length):
        total += hashes[k : k + n] * PLACES[k]
    return mix(total)
