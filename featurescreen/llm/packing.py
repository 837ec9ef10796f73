"""Packing of token sequences into training windows by a plan over their lengths."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from featurescreen.llm.batches import id_and_text, slices
from featurescreen.llm.word_encoder import word_encoder

TRIPLES = 4  # combinations of three tried for each longest length
SWEEPS = 200  # of the least-squares solver


def combinations(lengths: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Index triples of lengths that fill a window exactly: all of two pieces (third index -1), and for each longest piece the most frequent of three."""
    where = np.full(window + 1, -1)
    where[lengths] = np.arange(len(lengths))
    other = where[window - lengths]
    pairs = np.flatnonzero((other >= 0) & (other <= np.arange(len(lengths))))
    found = [np.stack([pairs, other[pairs], np.full(len(pairs), -1)], axis=1)]
    for a in range(len(lengths)):
        rest = window - lengths[a]
        b = np.arange(np.searchsorted(lengths, (rest + 1) // 2), min(a + 1, np.searchsorted(lengths, rest)))
        c = where[rest - lengths[b]]
        b, c = b[c >= 0], c[c >= 0]
        best = np.argsort(-np.minimum(counts[b], counts[c]), kind="stable")[:TRIPLES]
        found.append(np.stack([np.full(len(best), a), b[best], c[best]], axis=1))
    return np.concatenate(found)


def repeats(combos: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each combination: non-negative least squares against the histogram, by multiplicative updates."""
    used, column = combos >= 0, np.repeat(np.arange(len(combos)), 3).reshape(-1, 3)
    rows, cols = combos[used], column[used]
    x = np.ones(len(combos))
    wanted = np.bincount(cols, counts[rows], len(combos))
    for _ in range(SWEEPS):
        x *= wanted / np.maximum(np.bincount(cols, np.bincount(rows, x[cols], len(counts))[rows], len(combos)), 1e-12)
    return x


def plan(pieces: list[tuple[int, int, int]], window: int) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Full windows of (document, start, length) pieces shorter than a window, and the pieces left, fewer than would fill one.

    Combinations of lengths that fill a window come first, as often as the solver says and the
    pieces allow. The rest goes in greedily, longest first; a gap that no piece fits is closed by
    cutting the shortest piece that is longer.
    """
    by_length = defaultdict(list)
    for p in pieces:
        by_length[p[2]].append(p)
    lengths = np.array(sorted(by_length))
    windows: list[list[tuple[int, int, int]]] = []
    if len(lengths):
        counts = np.array([len(by_length[n]) for n in lengths.tolist()], dtype=float)
        combos = combinations(lengths, counts, window)
        times = np.rint(repeats(combos, counts)).astype(int) if len(combos) else []
        for k in np.argsort(-np.asarray(times), kind="stable"):
            own = [by_length[lengths[i]] for i in combos[k] if i >= 0]
            need = {id(p): sum(q is p for q in own) for p in own}
            for _ in range(min(times[k], *(len(p) // need[id(p)] for p in own))):
                windows.append([p.pop() for p in own])
    rest = sorted((p for own in by_length.values() for p in own), key=lambda p: p[2])
    sizes, total = [p[2] for p in rest], sum(p[2] for p in rest)
    while total >= window:
        room, own = window, []
        while room:
            k = bisect_right(sizes, room)
            doc, start, n = rest.pop(k - 1 if k else 0)
            sizes.pop(k - 1 if k else 0)
            take = min(n, room)
            own.append((doc, start, take))
            room -= take
            if take < n:
                insort(rest, (doc, start + take, n - take), key=lambda p: p[2])
                insort(sizes, n - take)
        windows.append(own)
        total -= window
    return windows, rest


def tail(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """The last pieces, in sequences whose lengths are powers of two and so need no padding."""
    total, left = sum(p[2] for p in pieces), sorted(pieces, key=lambda p: p[2])
    for bit in reversed(range(total.bit_length())):
        if room := total & 1 << bit:
            own = []
            while room:
                doc, start, n = left.pop()
                take = min(n, room)
                own.append((doc, start, take))
                room -= take
                if take < n:
                    left.append((doc, start + take, n - take))
            yield own


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096, id_col: str = "doc_id", text_col: str = "text", group_tokens: int = 1 << 22) -> DataFrame:
    """Encode every text, append ``end_id``, and pack all ids into sequences of at most ``window`` ids.

    A row is a piece of a document: its id, ``start`` and ``length`` in the document's ids, the
    ``ids`` themselves (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and the
    piece's ``offset`` in that sequence. Sequences are full but for the last few of a partition,
    whose lengths are powers of two. Each partition packs its own rows, ``group_tokens`` ids at a
    time, so nothing is shuffled and memory is bounded; a text longer than a window gives full
    windows first and only its remainder is combined with others. Empty texts have the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, end = TaskContext.get().partitionId() << 40, np.uint32(end_id).astype("<u4").tobytes()
        held: dict[int, tuple] = {}  # documents with pieces yet to place: id, where `rest` starts, rest of the ids, ids in all
        pieces: list[tuple[int, int, int]] = []
        rows: list[tuple] = []
        key = held_ids = 0
        names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def place(own: list[tuple[int, int, int]]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, n in own:
                name, base, ids, total = held[doc]
                rows.append((name, start, n, ids[4 * (start - base) : 4 * (start - base + n)], total, sequence, offset))
                offset += n
            sequence += 1

        def out(kind: pa.DataType) -> Iterator[pa.RecordBatch]:
            for k in range(0, len(rows), 5000):
                columns = list(zip(*rows[k : k + 5000]))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *(pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names[1:], columns[1:]))], names)
            rows.clear()

        kind = None
        for batch in slices(batches, 1 << 20):
            kind = batch.column(0).type
            for name, ids in zip(batch.column(0).to_pylist(), word_encoder(tokenizer).encode(batch.column(1).to_pylist())):
                ids += end
                total = len(ids) // 4
                full = total - total % window
                held[key] = (name, 0, ids, total)
                for start in range(0, full, window):
                    place([(key, start, window)])
                held[key] = (name, full, ids[4 * full :], total)
                if total > full:
                    pieces.append((key, full, total - full))
                    held_ids += total - full
                key += 1
            if held_ids >= group_tokens:
                windows, pieces = plan(pieces, window)
                for own in windows:
                    place(own)
                held = {doc: held[doc] for doc, _, _ in pieces}
                held_ids = sum(n for _, _, n in pieces)
            yield from out(kind)
        windows, pieces = plan(pieces, window)
        for own in [*windows, *tail(pieces)]:
            place(own)
        yield from out(kind)

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long").withColumnRenamed("id", id_col)
