"""Whole Arrow batches of text as words and word fingerprints.

The byte tables below decide what a word is; finding and hashing words is
done on a batch's bytes at once with numpy, a few megabytes at a time, so a
single very long text costs no more memory than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


def _byte_table(separators: set[int]) -> bytes:
    lower = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
    return bytes(32 if c in separators else lower.get(c, c) for c in range(256))


# Words are runs of anything but ASCII white space.
BY_SPACE = _byte_table({0x20, *range(0x09, 0x0E)})
# Words are runs of ASCII letters and digits and of all other characters.
BY_PUNCTUATION = _byte_table({*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})

_random = np.random.default_rng(20260301)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a batch: byte range in ``data``, fingerprint, and per text
    the number of the first word (``first`` has one entry more than texts)."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    mark: np.ndarray
    first: np.ndarray
    text_start: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that equal inputs alone stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a text column of about ``limit`` bytes each."""
    size = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(size) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(column)] if len(column) else []
    for a, b in zip(edges, edges[1:]):
        yield column.slice(a, b - a)


def fingerprints(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit value for each byte range of ``data``; equal bytes give equal values."""
    length = end - start
    if not len(length):
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(int(length.max()), _STEP, np.uint64))
    at = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(at, length)
    chars = data[place + np.repeat(start, length)]
    return mix(np.add.reduceat(_BYTE_VALUES[chars] * powers[place], at) + length.astype(np.uint64))


def words(column: pa.Array, table: bytes) -> Words:
    """Words of every text, lower-cased in ASCII; null is an empty text."""
    texts = [x or b"" for x in column.cast(pa.binary()).to_pylist()]
    raw = b" ".join(texts)
    data = np.frombuffer(raw.translate(table), np.uint8)
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = data == 32
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    start, end = edges[::2], edges[1::2]
    marks = [np.zeros(0, np.uint64)]
    cuts = np.searchsorted(end, np.arange(0, len(data) + CHUNK_BYTES, CHUNK_BYTES)) if len(end) else []
    for a, b in zip(cuts, [*cuts[1:], len(end)]):
        if b > a:
            marks.append(fingerprints(data, start[a:b], end[a:b]))
    text_start = np.cumsum([0, *(len(x) + 1 for x in texts)])
    return Words(raw, start, end, np.concatenate(marks), np.searchsorted(start, text_start), text_start)


def shingles(w: Words, size: int) -> Iterator[np.ndarray]:
    """Each text's set of runs of ``size`` words as sorted fingerprints; a
    shorter text is one run, a text without words has none."""
    n = len(w.mark)
    runs = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        runs[: n - k] = mix(runs[: n - k] * _STEP + w.mark[k:])
    for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for m in w.mark[a:b]:
                whole = mix(whole * _STEP + m)
            yield whole + np.uint64(b - a)
        else:
            yield np.zeros(0, np.uint64)
