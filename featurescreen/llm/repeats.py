"""Passages that occur more than once anywhere in a corpus, by refinement of q-gram buckets.

The bucket of a position is named by the bytes that follow it. A longer string's bucket comes from
the buckets of two shorter ones at later offsets, so names are reused from one length to the next:
8, 16, 32, 50, 100 and at last 200 bytes. Only positions whose shorter string occurs elsewhere are
refined further. Sorting every suffix isn't needed for that: all windows of 200 bytes that hold the
same bytes pick the same 50-byte string in them (the one with the least name, the first of equals),
so runs of windows with one pick stand for their bucket until it is known to hold different text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurescreen.functions.columns import col
from featurescreen.llm.batches import slices, utf8
from featurescreen.llm.storage import Workspace

GRAM = 50
SLICE = 1 << 18  # bytes of text whose names are held at a time, several numbers for each byte
SEGMENT = 1 << 22  # windows of a text that are looked at together; places in it fit PLACE bits
PLACE = np.uint64((1 << 24) - 1)
PART = 16  # neighbouring windows that are refined together
CONTEXT_NAMES = ["content", "n", "lead", "body", "cores"]
CONTEXT = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.struct([("part", pa.int32()), ("core", pa.int64())]))]
FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], dtype=np.uint64)


def refine(names: np.ndarray, shift: int) -> np.ndarray:
    """Names of the strings that reach ``shift`` bytes further, from the names at a place and at ``shift`` bytes after it."""
    return mixed(names[:-shift], names[shift:])


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a * FACTORS[0]
    out += b
    out ^= out >> np.uint64(29)
    out *= FACTORS[1]
    out ^= out >> np.uint64(32)
    return out


def buckets(data: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the GRAM-byte and the ``window``-byte string at each place of ``data``, which holds a window at least."""
    names = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).astype(np.uint64)
    size = 8
    while size < GRAM:
        shift = min(size, GRAM - size)
        names, size = refine(names, shift), size + shift
    grams = names
    while size < window:
        shift = min(size, window - size)
        names, size = refine(names, shift), size + shift
    return grams, names


def picks(grams: np.ndarray, span: int) -> np.ndarray:
    """Place of the least name among each ``span`` successive ones, the first of equals."""
    least, size = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), 1
    while size < span:
        shift = min(size, span - size)
        least, size = np.minimum(least[:-shift], least[shift:]), size + shift
    return (least & PLACE).astype(np.int64)


def runs(texts: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Row, first and last window, gram and content of every run of windows with the same pick."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    data = b"".join(texts)
    if len(data) < window:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams, strings = buckets(data, window)
    pick = picks(grams, window - GRAM + 1)
    valid = np.ones(len(data) + 1, dtype=bool)
    for a, b in zip((ends - np.minimum(sizes, window - 1)).tolist(), ends.tolist()):
        valid[a:b] = False  # windows that would reach into the next text
    valid = valid[: len(pick)]
    turn = np.flatnonzero(np.diff(pick)) + 1
    edge = np.zeros(len(pick) + 1, dtype=bool)
    edge[[0, len(pick)]] = True
    edge[turn] = True
    edge[np.flatnonzero(np.diff(valid)) + 1] = True
    bounds = np.flatnonzero(edge)
    first, last = bounds[:-1], bounds[1:] - 1
    first, last = first[valid[first]], last[valid[first]]
    row = np.searchsorted(ends, first, "right")
    gram = grams[pick[first]]
    content = mixed(mixed(strings[first], strings[last]), ((last - first) << 8 | (pick[first] - first)).astype(np.uint64))
    start = (ends - sizes)[row]
    return row, first - start, last - start, gram, content


def segments(texts: list[bytes], window: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Rows, offsets and bytes to look at together; a very long text comes in overlapping segments."""
    short = [k for k, t in enumerate(texts) if len(t) <= SEGMENT]
    yield short, [0] * len(short), [texts[k] for k in short]
    for k in sorted(set(range(len(texts))) - set(short)):
        for at in range(0, len(texts[k]), SEGMENT):
            yield [k], [at], [texts[k][at : at + SEGMENT + window - 1]]


def character(text: bytes, at: int) -> tuple[int, int]:
    """Start and end of the UTF-8 character that a cut before byte ``at`` would split, else ``at`` twice."""
    for start in range(at - 1, max(at - 4, -1), -1):
        if text[start] >= 0xC0:
            end = start + (2 if text[start] < 0xE0 else 3 if text[start] < 0xF0 else 4)
            try:
                text[start:end].decode()
            except UnicodeDecodeError:
                break
            return (start, end) if at < end else (at, at)
        if text[start] < 0x80:
            break
    return at, at


def removed(text: bytes, marks: list[dict], window: int, whole_characters: bool = False) -> tuple[bytes, list[dict]]:
    """The text without all bytes of the marked windows, and the removed spans, widened to whole characters if asked for."""
    cover = np.zeros(len(text) + 1, dtype=np.int32)
    first, last = (np.array([m[k] for m in marks], dtype=np.int64) for k in ("first", "last"))
    np.add.at(cover, first, 1)
    np.add.at(cover, last + window, -1)
    gone = np.cumsum(cover) > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
    if whole_characters:
        for a, b in (character(text, at) for at in edges):
            gone[a:b] = True
        edges = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
    spans = list(zip(edges[::2], edges[1::2]))
    kept = [text[a:b] for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(text)])]
    return b"".join(kept), [{"start": a, "end": b} for a, b in spans]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 200, whole_characters: bool = False) -> DataFrame:
    """Every row's id, ``n_bytes``, ``kept`` (the remaining UTF-8 bytes) and the removed ``spans``.

    A byte goes if a string of ``window`` bytes that covers it also starts anywhere else, in the
    same text or another. All occurrences go, judged on the input. Strings never cross texts; a
    shorter text stays whole, null counts as empty, and repeated rows are copies of each other.
    With ``whole_characters``, a character that a span's edge would split goes with the span.
    """
    if window <= GRAM or window - GRAM >= 256:
        raise ValueError(f"window must be {GRAM + 1} to {GRAM + 255} bytes")
    work = Workspace(docs.sparkSession, "repeats")
    # Rows are told apart by id and text, so a repeated id does no harm.
    texts = docs.select(col(id_col).alias("id"), utf8(text_col).alias("text")).select(F.xxhash64("id", "text").alias("key"), "text", "id")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            keys = batch.column(0).to_numpy()
            for rows, offsets, parts in segments(batch.column(1).to_pylist(), window):
                row, first, last, gram, content = runs(parts, window)
                at = np.array(offsets, dtype=np.int64)[row]
                own = keys[np.array(rows, dtype=np.int64)[row]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own, first + at, (last - first).astype(np.int16), gram.view(np.int64), content.view(np.int64))], ["key", "first", "more", "gram", "content"])

    found = work.save(texts.select("key", "text").mapInArrow(find, "key long, first long, more short, gram long, content long"), "runs")
    grams = found.groupBy("gram").agg(F.count("*").alias("n"), F.min("content").alias("a"), F.max("content").alias("b")).where("n > 1")
    # Written first, so that the join has shuffles of its own and Spark can split a gram that many runs share.
    grams = work.save(grams.select("gram", (F.col("a") != F.col("b")).alias("mixed")), "grams")
    shared = work.save(found.join(grams, "gram"), "shared")
    work.discard("runs")
    work.discard("grams")
    whole = shared.where("not mixed").select("key", "first", (F.col("first") + F.col("more")).alias("last"))

    # Runs whose gram also stands in different text: one of each content is refined, at first to
    # the bytes that PART neighbouring windows have in common, then to single windows.
    unlike = shared.where("mixed")
    one = unlike.groupBy("content").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "more")).alias("at"))
    asked = one.groupBy("at.key").agg(F.collect_list(F.struct("at.first", "at.more", "content", "n")).alias("asked"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            rows = []
            for text, wanted in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                for w in wanted:
                    body = text[w["first"] : w["first"] + w["more"] + window]
                    grams, cores = buckets(body, window - PART + 1)
                    lead = int(picks(grams[: window - GRAM + 1], window - GRAM + 1)[0])
                    parts = range((lead - w["more"]) // PART, lead // PART + 1)
                    rows.append((w["content"], w["n"], lead, body, [{"part": p, "core": int(cores[lead - p * PART].view(np.int64))} for p in parts]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), CONTEXT)], CONTEXT_NAMES)

    once = texts.select("key", "text").join(asked, "key").select("key", "text", "asked")
    contexts = work.save(once.mapInArrow(look, "content long, n long, lead int, body binary, cores array<struct<part: int, core: long>>"), "contexts")
    cores = contexts.select("content", F.inline("cores"))
    met = cores.groupBy("core").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a != b").select("core")
    parts = cores.join(met, "core").groupBy("content").agg(F.collect_set("part").alias("parts"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            found = []
            for body, lead, wanted in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                strings = buckets(body, window)[1]
                place = np.flatnonzero(np.isin((lead - np.arange(len(strings))) // PART, wanted))
                found.append((place, strings[place]))
            sizes = [len(p) for p, _ in found]
            columns = [np.repeat(batch.column(k).to_numpy(), sizes) for k in (0, 4)]
            columns += [np.concatenate([p for p, _ in found]).astype(np.int16), np.concatenate([s for _, s in found]).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["content", "n", "place", "string"])

    partly = contexts.join(parts, "content").select("content", "body", "lead", "parts", "n")
    strings = work.save(partly.mapInArrow(name, "content long, n long, place short, string long"), "strings")
    again = strings.groupBy("string").agg(F.sum("n").alias("times")).where("times > 1").select("string")
    places = strings.join(again, "string", "left_semi").select("content", "place").distinct()
    island = F.col("place") - F.row_number().over(Window.partitionBy("content").orderBy("place"))
    spans = places.withColumn("island", island).groupBy("content", "island").agg(F.min("place").alias("from"), F.max("place").alias("to"))
    copied = one.where("n > 1").select("content", F.lit(0).alias("from"), F.col("at.more").alias("to"))
    spans = work.save(spans.select("content", "from", "to").union(copied), "spans")
    work.discard("strings")
    work.discard("contexts")
    part = unlike.join(spans, "content").select("key", (F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last"))
    marks = whole.union(part).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("marks"))
    marks = work.save(marks, "marks")
    work.discard("shared")
    work.discard("spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            texts = batch.column(1).to_pylist()
            out = [removed(t, m, window, whole_characters) if m else (t, []) for t, m in zip(texts, batch.column(2).to_pylist())]
            spans = pa.array([s for _, s in out], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array([k for k, _ in out], pa.binary()), spans], ["id", "n_bytes", "kept", "spans"])

    kind = texts.schema["id"].dataType.simpleString()
    all_marks = texts.join(marks, "key", "left").select("id", "text", "marks")
    return all_marks.mapInArrow(cut, f"id {kind}, n_bytes long, kept binary, spans array<struct<start: long, end: long>>").withColumnRenamed("id", id_col)
