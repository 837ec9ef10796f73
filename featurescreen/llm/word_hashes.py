"""Words of UTF-8 texts as 64-bit hashes, found and hashed in whole arrays."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15], dtype=np.uint64)


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values, after which every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * FACTORS[0]
    x = (x ^ (x >> np.uint64(27))) * FACTORS[1]
    return x ^ (x >> np.uint64(31))


LETTERS = scramble(np.arange(1, 257, dtype=np.uint64))


def byte_set(members: bytes) -> np.ndarray:
    """A lookup table that tells which byte values are among ``members``."""
    return np.isin(np.arange(256), np.frombuffer(members, np.uint8))


def hashes_of(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash for each run of bytes; ``letters`` holds the runs of the given sizes (at least 1) one after another."""
    if not len(sizes):
        return np.empty(0, np.uint64)
    first = np.cumsum(sizes) - sizes
    powers = np.cumprod(np.full(int(sizes.max()), FACTORS[2]))
    place = np.arange(len(letters), dtype=np.int32) - np.repeat(first.astype(np.int32), sizes)
    values = LETTERS[letters]
    values *= powers[place]
    return scramble(np.add.reduceat(values, first))


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every longest run of true values."""
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def words(data: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every longest run of bytes that ``apart`` doesn't mark."""
    inside = ~apart[data]
    starts, ends = spans(inside)
    return starts, ends, hashes_of(data[inside], ends - starts)


def parts(text: bytes, limit: int, apart: re.Pattern[bytes]) -> Iterator[bytes]:
    """A long text in parts of about ``limit`` bytes, each cut after a match of ``apart``."""
    at = 0
    while len(text) - at > limit:
        found = apart.search(text, at + limit)
        end = found.end() if found else len(text)
        yield text[at:end]
        at = end
    yield text[at:]
