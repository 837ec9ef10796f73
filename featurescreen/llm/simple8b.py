"""Simple-8b coding of unsigned integers into 64-bit words, vectorised over many sequences.

A word holds a selector in its top four bits and as many equally wide values as fit in the other
60. Selector 0 is an escape: the next word is one value of more than 60 bits, as it is. Sequences
are cut into blocks of BLOCK values and each block starts a word of its own, so that blocks can be
coded side by side and one can be read without those before it.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024

# Values in a word and bits of each, by selector; selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def blocks_of(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every block of sequences that stand one after another."""
    per = -(-lengths // BLOCK)
    first = np.repeat(np.cumsum(lengths) - lengths, per)
    inner = np.arange(per.sum()) - np.repeat(np.cumsum(per) - per, per)
    starts = first + inner * BLOCK
    return starts, np.minimum(starts + BLOCK, np.repeat(np.cumsum(lengths), per))


SHORT = np.frexp(np.arange(1 << 16, dtype=float))[1].astype(np.uint8)


def widths(values: np.ndarray) -> np.ndarray:
    """Bits of each value."""
    if int(values.max()) < len(SHORT):
        return SHORT[values.astype(np.uint16)]
    high = values >> np.uint64(32)
    low = np.frexp((values & np.uint64(0xFFFFFFFF)).astype(np.float64))[1]
    return (np.where(high > 0, 32 + np.frexp(high.astype(np.float64))[1], low) if high.any() else low).astype(np.uint8)


def encode(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of all sequences and the number of words of each block."""
    values, lengths = values.astype(np.uint64), np.asarray(lengths, dtype=np.int64)
    starts, ends = blocks_of(lengths)
    n = len(values)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    # Widest of the next values: a window of c values is two overlapping windows of half as many.
    widest, reach = np.concatenate([widths(values), np.zeros(COUNTS.max(), np.uint8)]), 1
    selector = np.zeros(n, dtype=np.uint8)
    for s in range(len(BITS) - 1, 0, -1):  # a denser selector replaces a sparser one where all its values fit
        while reach < COUNTS[s]:
            shift = min(reach, COUNTS[s] - reach)
            widest = np.maximum(widest, np.concatenate([widest[shift:], np.zeros(shift, np.uint8)]))
            reach += shift
        np.copyto(selector, s, where=widest[:n] <= BITS[s])
    step = COUNTS.astype(np.int16)[selector]
    at, live, marks = starts, ends, np.zeros(n, dtype=bool)
    while len(live):  # each block's next word
        marks[at] = True
        at = at + step[at]
        more = at < live
        at, live = at[more], live[more]
    at = np.flatnonzero(marks)
    first = np.searchsorted(at, starts)
    kind = selector[at]
    size = 1 + (kind == 0)
    place = np.cumsum(size) - size
    words = np.zeros(size.sum(), dtype=np.uint64)
    words[place[kind == 0] + 1] = values[at[kind == 0]]
    held = np.minimum(np.repeat(ends, np.diff([*first, len(at)])) - at, COUNTS[kind])
    padded = np.concatenate([values, np.zeros(COUNTS.max(), np.uint64)])
    for s in np.unique(kind[kind > 0]):
        own = np.flatnonzero(kind == s)
        start = at[own]
        word = padded[start]
        for k in range(1, COUNTS[s]):
            word |= padded[k:][start] << np.uint64(k * BITS[s])
        word &= (np.uint64(1) << (held[own] * BITS[s]).astype(np.uint64)) - np.uint64(1)  # a block's last word ends with the block
        words[place[own]] = word | np.uint64(int(s) << 60)
    return words, np.add.reduceat(size, first)


def decode(words: np.ndarray, block_words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The values of all sequences, from the words, the words of each block and the sequences' lengths."""
    starts, ends = blocks_of(np.asarray(lengths, dtype=np.int64))
    out = np.zeros(ends[-1] if len(ends) else 0, dtype=np.uint64)
    if not len(out):
        return out
    kind = (words >> np.uint64(60)).astype(np.int64)
    escape = np.flatnonzero(kind == 0)  # a value after an escape has a bit over the 60th, so it isn't taken for one
    kind[escape + 1] = 0
    count = COUNTS[kind]
    count[escape + 1] = 0
    before = np.cumsum(count) - count
    first = np.cumsum(block_words) - block_words
    at = before - np.repeat(before[first] - starts, block_words)
    end = np.repeat(ends, block_words)
    out[at[escape]] = words[escape + 1]
    for s in np.unique(kind[kind > 0]):
        own = np.flatnonzero(kind == s)
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for k in range(COUNTS[s]):
            to = at[own] + k
            inside = to < end[own]
            out[to[inside]] = (words[own[inside]] >> np.uint64(k * BITS[s])) & mask
    return out
