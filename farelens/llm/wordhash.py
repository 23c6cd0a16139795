"""Word hashes of whole Arrow text columns, computed with array operations.

Texts are handled as UTF-8 bytes, so the cost per byte is a few array passes and no
Python object is made per word.  A word is a maximal run of the bytes a table marks;
A-Z count as a-z.  Two words get the same 64-bit hash only by accident (about one chance
in 10^19 per pair).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
# Texts are hashed in groups of about this many bytes, which bounds the working arrays
# (about 40 bytes for each byte of text).  A longer text forms a group of its own.
GROUP_BYTES = 1 << 19


def _marked(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Everything between white space (space, tab, line feed, vertical tab, form feed, return).
SPACE_SEPARATED = ~_marked((0x20, 0x20), (0x09, 0x0D))
# ASCII letters and digits, and every character outside ASCII.
ALPHANUMERIC = _marked((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE, GROUP_BYTES), _powers(_INVERSE, GROUP_BYTES)
EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_CODES = EXACT_CODES.copy()
_CODES[0x41:0x5B] = _CODES[0x61:0x7B]


def groups(texts: pa.Array | pa.ChunkedArray, limit: int = GROUP_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Split a text column into runs of rows of about ``limit`` bytes, with their first row."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield first, texts.slice(first, last - first)
        first = last


def word_hashes(texts: pa.Array, words: np.ndarray, codes: np.ndarray = _CODES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each text's first word.

    The second array has one entry more than there are texts, the number of all words.
    A null text has no words.  With ``EXACT_CODES``, capitals count as letters of their own.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[ends[0] : ends[-1]] if buffer else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    n = len(data)
    inside = words[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = ends[:-1][ends[:-1] < n]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, ends)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    powers, inverses = (_POWERS, _INVERSES) if n <= GROUP_BYTES else (_powers(_BASE, n), _powers(_INVERSE, n))
    codes = np.where(words, codes, np.uint64(0))[data]
    codes *= powers[:n]
    return mix(np.add.reduceat(codes, starts) * inverses[starts]), bounds


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words; a shorter text is one run of all its words."""
    width = min(width, len(hashes))
    if not width:
        return np.zeros(0, np.uint64)
    n = len(hashes) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    return mix(total)
