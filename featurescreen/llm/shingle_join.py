"""Documents whose sets of word shingles are alike, by an exact partition-based similarity join.

The universe of shingle hashes is cut into segments, their number set by the size band of the sets.
Sets within reach of each other differ in few shingles, so they agree in some segment, or differ
there by one shingle only. Each set is indexed by the hash of what it holds in each segment; small
sets also by what is left there without one of the shingles. A set then looks for partners in just
as many of its segments as the largest allowed difference asks for, and takes the least shared
ones: a segment that no other set shares costs nothing, so a common passage leads to no comparisons
as long as enough of a text is its own. Candidates are compared shingle by shingle.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurescreen.llm.batches import id_and_text, slices
from featurescreen.llm.components import connected_components
from featurescreen.llm.sieve import Sieve
from featurescreen.llm.storage import Workspace
from featurescreen.llm.word_hashes import FACTORS, byte_set, parts, scramble, words

SPACES = b" \t\n\x0b\x0c\r"
SPACE, GAP = byte_set(SPACES), re.compile(b"[" + SPACES + b"]")
BATCH = 1 << 20
SMALL = 33  # up to this size sets are also indexed without one shingle of a segment
SKETCH = 8  # longs of a sketch: the parity of how many shingles fall on each bit
MEMORY = 200_000  # sets that a task remembers, so that copies are emitted once

STARTS = [4]  # least size of each band; smaller sets are like equal ones only
while STARTS[-1] < 1 << 40:
    STARTS.append(STARTS[-1] * 17 // 10 + 1)


def word_hashes(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Hashes of each text's words in order, with A-Z in lower case."""
    if len(texts) == 1:
        yield np.concatenate([words(np.frombuffer(p.lower(), np.uint8), SPACE)[2] for p in parts(texts[0], BATCH, GAP)])
        return
    starts, _, hashes = words(np.frombuffer(b"\n".join(texts).lower(), np.uint8), SPACE)
    edges = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield hashes[a:b]


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, or of the whole sequence if it is shorter."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    out = hashes[:n]
    for k in range(1, size):
        out = out * FACTORS[2] + hashes[k : k + n]
    return np.unique(scramble(out))


def set_name(tokens: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    salted = tokens ^ FACTORS[0]
    return np.array([scramble(x).sum(dtype=np.uint64) for x in (tokens, salted)]).tobytes()


class Band:
    """How sets of a size band are indexed: cuts between segments, and the units that a set can spend.

    A segment looked up as it stands is one unit, and finds partners that are equal there; with
    one-shingle deletions it is two, and finds those that differ there by one shingle. Partners that
    differ in d shingles are found by any d + 1 units. Larger bands have an eighth more than needed.
    """

    def __init__(self, number: int):
        self.number, self.last = number, STARTS[number + 1] - 1
        self.deletions = self.last <= SMALL
        need = 2 * self.last // 9 + 1
        self.segments = (need + 1) // 2 if self.deletions else need + need // 8 + 1
        self.units = self.segments * (2 if self.deletions else 1)
        self.cuts = np.array([k * (1 << 64) // self.segments for k in range(1, self.segments)], dtype=np.uint64)
        self.seeds = scramble(np.arange(self.segments, dtype=np.uint64) + np.uint64(number << 40))

    def signatures(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Signature, segment, and whether a shingle was left out."""
        salted = scramble(tokens ^ FACTORS[1])
        edges = np.concatenate([[0], np.searchsorted(tokens, self.cuts), [len(tokens)]])
        sums = np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(salted)])[edges]) + self.seeds
        segment = np.arange(self.segments)
        if not self.deletions:
            return scramble(sums), segment, np.zeros(self.segments, bool)
        of = np.repeat(segment, np.diff(edges))
        return scramble(np.concatenate([sums, sums[of] - salted])), np.concatenate([segment, of]), np.arange(self.segments + len(of)) >= self.segments


@lru_cache(maxsize=None)
def band(number: int) -> Band:
    return Band(number)


def bands(size: int) -> list[Band]:
    """The band of a set and, if it may have partners there, the next one. The larger set of a pair looks for the other."""
    own = bisect_right(STARTS, size) - 1
    return [] if own < 0 else [band(own)] + [band(own + 1)] * (5 * size >= 4 * STARTS[own + 1])


def per_set(shingle_words: int, look: Callable[[np.ndarray, bytes], pa.RecordBatch | None]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Applies ``look`` to the shingles and name of each distinct set of a task that can have partners."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in slices(batches, BATCH):
            out = []
            for hashes in word_hashes(batch.column(1).to_pylist()):
                tokens = shingles(hashes, shingle_words)
                name = set_name(tokens)
                if len(tokens) >= STARTS[0] and name not in seen:
                    seen.add(name)
                    out.append(look(tokens, name))
            if len(seen) > MEMORY:
                seen.clear()
            out = [x for x in out if x is not None]
            if out:
                yield pa.Table.from_batches(out).combine_chunks().to_batches()[0]

    return run


def index_rows(tokens: np.ndarray, name: bytes) -> pa.RecordBatch:
    """The signatures of a set beside half of its name."""
    found = np.concatenate([b.signatures(tokens)[0] for b in bands(len(tokens))])
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(found), np.frombuffer(name, np.int64)[0]))], ["key", "half"])


ENTRY = pa.struct([("key", pa.int64()), ("segment", pa.int32()), ("deleted", pa.bool_()), ("own", pa.bool_())])
NEAR = [("name", pa.binary()), ("n", pa.int32()), ("spare", pa.int32()), ("deletions", pa.bool_()), ("near", pa.int32()), ("sketch", pa.list_(pa.int64())), ("tokens", pa.binary()), ("entries", pa.list_(ENTRY))]
NEAR_DDL = "name binary, n int, spare int, deletions boolean, near int, sketch array<long>, tokens binary, entries array<struct<key: long, segment: int, deleted: boolean, own: boolean>>"


def shared_entries(shared: Sieve) -> Callable[[np.ndarray, bytes], pa.RecordBatch | None]:
    """Sets that share enough segments with others to have a partner, and those segments."""

    def look(tokens: np.ndarray, name: bytes) -> pa.RecordBatch | None:
        size, entries, near, likely = len(tokens), [], 0, False
        for k, b in enumerate(bands(size)):
            keys, segment, deleted = b.signatures(tokens)
            at = np.flatnonzero(shared.passes(keys))
            most = (size + min(b.last, 5 * size // 4)) // 9  # shingles in which a partner may differ
            likely |= len(at) >= (1 if b.deletions else b.segments - most)
            near = near if k else 1000 * len(at) // len(keys)
            entries += [{"key": x, "segment": s, "deleted": d, "own": not k} for x, s, d in zip(keys[at].view(np.int64).tolist(), segment[at].tolist(), deleted[at].tolist())]
        if not likely:
            return None
        own = bands(size)[0]
        ones = np.bincount((tokens & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
        sketch = np.packbits(ones.astype(np.uint8), bitorder="little").view(np.int64).tolist()
        row = [name, size, own.units - (2 * size // 9 + 1), own.deletions, near, sketch, tokens.tobytes(), entries]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, (_, t) in zip(row, NEAR)], [c for c, _ in NEAR])

    return look


def alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose intersection is at least so many percent of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("name").alias(side), F.col("tokens").alias(f"tokens_{side}")), side)
    return pairs.select("a", "b", "tokens_a", "tokens_b").mapInArrow(run, "a binary, b binary")


def within_reach(a: str, b: str) -> Column:
    """Whether sizes and sketches allow two sets to be alike; each bit that differs is a shingle that only one has."""
    differ = sum((F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in range(1, SKETCH)), F.bit_count(F.col(f"{a}.sketch")[0].bitwiseXOR(F.col(f"{b}.sketch")[0])))
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (5 * m >= 4 * n) & (5 * n >= 4 * m) & (9 * differ <= n + m)


def hub_pairs(sets: DataFrame, entries: DataFrame) -> DataFrame:
    """One pair for most sets: with the set, among those it shares segments with, that shares most with others."""
    hubs = entries.groupBy("key").agg(F.max(F.struct("near", "name")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    met = entries.join(hubs.select("key", F.col("hub.name").alias("hub")), "key").where("hub != name").groupBy("name", "hub").count()
    best = met.groupBy("name").agg(F.max(F.struct("count", "hub")).alias("best"))
    return best.select(F.col("name").alias("a"), F.col("best.hub").alias("b"))


def other_pairs(sets: DataFrame, entries: DataFrame, joined: DataFrame, work: Workspace) -> DataFrame:
    """All pairs that may be alike and aren't joined by other links yet."""
    entries = entries.drop("near")
    entries = entries.join(joined.select(F.col("node").alias("name"), "component"), "name", "left").withColumn("component", F.coalesce("component", "name"))
    mixed = entries.groupBy("key").agg(F.count("*").alias("cost"), F.min("component").alias("a"), F.max("component").alias("b")).where("a != b").select("key", "cost")
    entries = work.save(entries.join(mixed, "key"), "contested")
    # A set may leave out as many units as it can spare; it leaves out the dearest.
    costs = entries.where("own").groupBy("name", "segment").agg(
        F.first("spare").alias("spare"), F.first("deletions").alias("deletions"), F.coalesce(F.max(F.when(~F.col("deleted"), F.col("cost"))), F.lit(0)).alias("whole"), F.coalesce(F.sum(F.when(F.col("deleted"), F.col("cost"))), F.lit(0)).alias("less")
    )
    units = F.array(F.struct(F.col("whole").alias("cost"), F.lit(False).alias("deleted")), F.struct(F.when(F.col("deletions"), F.greatest("whole", "less")).otherwise(0).alias("cost"), F.lit(True).alias("deleted")))
    units = costs.select("name", "segment", "spare", F.inline(units)).where("cost > 0")
    dearest = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("cost"), F.desc("deleted"), "segment"))
    asked = units.withColumn("place", dearest).where("place > spare").select("name", "segment", "deleted")
    asked = entries.where("own").join(asked, ["name", "segment", "deleted"]).select("key", "name", "component")
    about = sets.select("name", F.struct("n", "sketch").alias("about"))
    left = asked.join(about, "name").select("key", F.col("name").alias("a"), F.col("component").alias("of_a"), F.col("about").alias("about_a"))
    right = entries.select("key", "name", "component").join(about, "name").select("key", F.col("name").alias("b"), F.col("component").alias("of_b"), F.col("about").alias("about_b"))
    return left.join(right, "key").where((F.col("of_a") != F.col("of_b")) & (F.col("about_b.n") <= F.col("about_a.n")) & within_reach("about_a", "about_b")).select("a", "b").distinct()


def shingle_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Every row's id, ``n_shingles`` (distinct ones) and ``component_id``.

    Two documents are linked if the shingles they share are at least ``percent`` (80 or more) of all
    that either has. The component is named after the smallest id that can be reached, the row's own
    included. A-Z are lower-cased; a text with fewer words than a shingle is one shingle; texts
    without words, null ones included, are linked with nothing. Rows with equal sets are linked,
    whatever their ids. A null id counts only if its component has no other. An empty table gives no rows.
    """
    if percent < 80:
        raise ValueError("percent must be 80 or more")
    work = Workspace(docs.sparkSession, "shingle-join")
    texts = id_and_text(docs, id_col, text_col)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BATCH):
            found = [shingles(h, shingle_words) for h in word_hashes(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(x) for x in found], pa.int64()), pa.array([set_name(x) for x in found], pa.binary())], ["id", "n", "name"])

    rows = work.save(texts.mapInArrow(name, f"id {texts.schema['id'].dataType.simpleString()}, n long, name binary"), "documents")
    index = texts.mapInArrow(per_set(shingle_words, index_rows), "key long, half long")
    shared = index.groupBy("key").agg(F.min("half").alias("a"), F.max("half").alias("b")).where("a != b").select("key")
    known = Sieve(shared, 27)
    work.free_shuffles()
    sets = texts.mapInArrow(per_set(shingle_words, shared_entries(known)), NEAR_DDL)
    sets = work.save(sets.dropDuplicates(["name"]), "sets")
    entries = sets.select("name", "spare", "deletions", "near", F.inline("entries"))

    first = work.save(alike(hub_pairs(sets, entries), sets, percent), "first-links")
    joined = connected_components(first, Workspace(docs.sparkSession, "shingle-join-first"))
    pairs = work.save(other_pairs(sets, entries, joined, work), "pairs")
    work.discard("contested")
    links = work.save(first.union(alike(pairs, sets, percent)), "links")
    linked = connected_components(links, Workspace(docs.sparkSession, "shingle-join-all"))

    own = rows.where("n > 0").groupBy("name").agg(F.min("id").alias("least"))
    named = own.join(linked.withColumnRenamed("node", "name"), "name", "left").select("name", "least", F.coalesce("component", "name").alias("component"))
    named = work.save(named, "classes")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = named.join(least, "component").select("name", "component_id")
    return rows.join(classes, "name", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
