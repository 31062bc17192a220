"""Vectorised hashing of the words of many texts at once.

Texts stay in the Arrow buffer they arrive in. A word's 64-bit hash is a
polynomial over its bytes, read off one running sum, so no word becomes a
Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cuadra.llm.worker_memory import release

_SEED = np.random.default_rng(20240229)
_BYTE = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
for _upper in range(65, 91):  # A-Z count as a-z
    _BYTE[_upper] = _BYTE[_upper + 32]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = _SEED.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BLOCK = 1 << 20

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows;
    null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return (raw[offsets[0] : offsets[-1]], offsets - offsets[0]) if len(column) else (raw[:0], np.zeros(1, np.int64))


def small_batches(batches: Iterator[pa.RecordBatch], column: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a text column holds about ``size`` bytes at most, as the
    arrays derived from it take many times that. What tasks of other kinds kept in
    this process is let go first."""
    release()
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else [0]
        for a, b in zip(cuts, [*cuts[1:], len(part)]):
            yield batch.slice(a, b - a)


class _Powers:
    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (
                np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, b, np.uint64), dtype=np.uint64)])
                for b in (_BASE, _INVERSE)
            )
        return self.up, self.down


POWERS = _Powers()


def word_hashes(
    raw: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE, prefix: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without separators, A-Z lower-cased) in order,
    and for each text the index of its first word (n + 1 values). With ``prefix``
    only so many bytes of each word count."""
    space = separators[raw]
    text_start = np.zeros(len(raw) + 1, dtype=bool)
    text_start[offsets] = True
    begins = ~space
    begins[1:] &= space[:-1] | text_start[1:-1]
    starts = np.flatnonzero(begins)
    ends = ~space
    ends[:-1] &= space[1:] | text_start[1:-1]
    ends = np.flatnonzero(ends)
    if prefix:
        ends = np.minimum(ends, starts + prefix - 1)
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + _BLOCK)))
        low, high = starts[first], ends[last - 1] + 1
        up, down = POWERS.get(int(high - low))
        terms = _BYTE[raw[low:high]] * up[: high - low]
        sums = np.cumsum(terms, dtype=np.uint64)
        s, e = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[e] - sums[s] + terms[s]) * down[s]
        first = last
    return mix(out), np.searchsorted(starts, offsets)


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``words``-word shingles.
    A shorter text has its whole word sequence as one; one without words, none."""
    hashes, first = word_hashes(raw, offsets)
    if len(hashes) >= words:
        joined = np.zeros(len(hashes) - words + 1, np.uint64)
        for k in range(words):
            joined += hashes[k : len(hashes) - words + 1 + k] * _PLACES[k]
        joined = mix(joined)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            x = np.sort(joined[a : b - words + 1])
            out.append(x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) > 1 else x)
        elif b > a:
            out.append(mix(np.sum(hashes[a:b] * _PLACES[: b - a], keepdims=True, dtype=np.uint64) + np.uint64(b - a)))
        else:
            out.append(hashes[:0])
    return out
