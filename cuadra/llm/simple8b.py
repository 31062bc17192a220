"""Simple-8b word-aligned coding of token ids, vectorised.

Each 64-bit word holds a 4-bit selector in its top bits and as many equally wide
ids below as the selector says. Ids wider than 30 bits are escaped: selector 15
carries one id of up to 60 bits.
"""

from __future__ import annotations

import numpy as np

#: Ids per word and bits per id, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 30, 30, 60])
_ESCAPE = 15


def encode(ids: np.ndarray) -> np.ndarray:
    """Pack non-negative ids below 2**60 into 64-bit words."""
    ids = np.ascontiguousarray(ids, np.uint64)
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64)
    if int(ids.max()) >> 60:
        raise ValueError("ids must be below 2**60")
    # The bits of the widest of the next 1, 2, 3 ... ids, as far as they go.
    widths = np.frexp(ids.astype(float))[1].astype(np.uint8)  # exact up to 53 bits; above 30 all are escaped
    choice = np.where(widths > 30, _ESCAPE, 13).astype(np.int8)
    widest, length = widths, 1
    for selector in range(12, -1, -1):  # a later one packs more ids
        if COUNTS[selector] > n:
            break
        while length < COUNTS[selector]:
            shift = min(length, COUNTS[selector] - length)
            widest = np.maximum(widest[:-shift], widest[shift:])
            length += shift
        choice[: len(widest)][widest <= BITS[selector]] = selector
    counts = COUNTS.astype(np.uint8).take(choice).tobytes()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += counts[at]
    starts = np.array(starts)
    selectors = choice[starts].astype(np.int64)
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        own = np.flatnonzero(selectors == selector)
        for k in range(COUNTS[selector]):
            words[own] |= ids[starts[own] + k] << np.uint64(k * BITS[selector])
    return words


def offsets(words: np.ndarray) -> np.ndarray:
    """The number of ids before each word."""
    counts = COUNTS[(words >> np.uint64(60)).astype(np.int64)]
    return np.cumsum(counts) - counts


def decode(words: np.ndarray) -> np.ndarray:
    """The ids packed in the words."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    starts = offsets(words)
    ids = np.empty(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        own = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        for k in range(COUNTS[selector]):
            ids[starts[own] + k] = (words[own] >> np.uint64(k * BITS[selector])) & mask
    return ids
