"""Phrases whose words keep company, mined by joining sorted relations of their occurrences.

Occurrences of length one are the words of the texts in order. Each further length comes from the
one before: occurrences at neighbouring places are joined, groups of equal phrases counted, and
only occurrences of frequent phrases kept for the next join, as no longer phrase can be frequent
without them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurescreen.functions.columns import col
from featurescreen.llm.batches import slices, utf8
from featurescreen.llm.sieve import Sieve
from featurescreen.llm.storage import Workspace
from featurescreen.llm.word_hashes import FACTORS, byte_set, parts, scramble, words

MARKS = b".,;:!?\n\x0b\x0c\r"  # between two pieces of a text
MARK, APART = byte_set(MARKS), byte_set(MARKS + b" \t")
PIECE_END = re.compile(b"[" + MARKS + b"]")
BATCH = 1 << 20
SALTS = 64


class Occurrences:
    """Words of some texts in order: hash (of language and word), piece, and the place of their bytes."""

    def __init__(self, langs: list[str], texts: list[bytes]):
        self.langs, self.data = langs, b"\n".join(texts).lower() + b"\n"
        data = np.frombuffer(self.data, np.uint8)
        self.starts, self.ends, hashes = words(data, APART)
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.starts, "right")
        seeds = np.array([xxhash.xxh64_intdigest(x) for x in langs], dtype=np.uint64)
        self.hashes = scramble(hashes + seeds[self.text])
        piece = np.cumsum(MARK[data])[self.starts]
        self.follows = np.flatnonzero(piece[:-1] == piece[1:])  # words with a next one in their piece


def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Occurrences]:
    for batch in slices(batches, BATCH):
        langs, texts = (batch.column(k).to_pylist() for k in (0, 1))
        if len(texts) > 1:
            yield Occurrences(langs, texts)
        else:
            yield from (Occurrences(langs, [p]) for p in parts(texts[0], BATCH, PIECE_END))


def pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return scramble(left * FACTORS[2] + right)


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for found in occurrences(batches):
        hashes, first, n = np.unique(found.hashes, return_index=True, return_counts=True)
        spelled = [found.data[a:b] for a, b in zip(found.starts[first].tolist(), found.ends[first].tolist())]
        langs = pa.array(found.langs).take(pa.array(found.text[first]))
        yield pa.RecordBatch.from_arrays([signed(hashes), langs, pa.array(spelled, pa.binary()), pa.array(n)], ["key", "lang", "word", "n"])


def frequent_pairs(frequent: Sieve, known: Sieve | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of neighbouring words that pass the sieve of frequent words.

    Without ``known`` they are counted. With it, a sieve of frequent pairs, their places are listed,
    and whether such a pair also stands at the next place (``leads``) and at the one before (``ends``).
    Pairs with neither are left out, as no triple holds them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        for found in occurrences(batches):
            likely = frequent.passes(found.hashes)
            at = found.follows[likely[found.follows] & likely[found.follows + 1]]
            left, right = found.hashes[at], found.hashes[at + 1]
            keys = pair_key(left, right)
            if known is None:
                _, first, n = np.unique(keys, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([signed(left[first]), signed(right[first]), pa.array(n)], ["w1", "w2", "n"])
            else:
                keep = known.passes(keys)
                at, left, right = at[keep], left[keep], right[keep]
                next_to = np.concatenate([[False], np.diff(at) == 1, [False]])
                leads, ends = next_to[1 : len(at) + 1], next_to[: len(at)]
                keep = leads | ends
                columns = [signed(left[keep]), signed(right[keep]), pa.array(at[keep] + place), pa.array(leads[keep]), pa.array(ends[keep])]
                yield pa.RecordBatch.from_arrays(columns, ["w1", "w2", "place", "leads", "ends"])
                place += len(found.hashes)

    return run


def pair_keys(pairs: DataFrame) -> DataFrame:
    """The sieve's keys of a table of pairs, computed as `pair_key` does."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(k).to_numpy().view(np.uint64) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([signed(pair_key(left, right))], ["key"])

    return pairs.select("w1", "w2").mapInArrow(run, "key long")


def cohesion(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts of up to 14 digits."""
    a, left, right = (x.cast("decimal(14,0)") for x in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, left * right)


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = 10, longer_share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language by cohesion.

    A-Z are lower-cased; marks end a piece, and phrases never leave one. A phrase found ``a`` times
    is cut into two parts found ``l`` and ``r`` times; ``score`` is floor(1000000 * a * a / (l * r))
    of its lowest-scoring cut. Pairs inside a triple that has at least ``longer_share`` percent of
    their occurrences are left out. ``n`` counts all words of the language. A null language is
    ``und``, a null text is empty; repeated rows count each time; an empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce(col(lang_col), F.lit("und")).alias("lang"), utf8(text_col).alias("text"))

    seen = texts.mapInArrow(count_words, "key long, lang string, word binary, n long")
    seen = work.save(seen.groupBy("key", "lang", "word").agg(F.sum("n").alias("n")), "words")
    totals = seen.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = work.save(seen.where(F.col("n") >= min_count), "frequent-words")
    words_sieve = Sieve(frequent)

    counted = texts.mapInArrow(frequent_pairs(words_sieve), "w1 long, w2 long, n long").groupBy("w1", "w2").agg(F.sum("n").alias("a"))
    pairs = work.save(counted.where(F.col("a") >= min_count), "frequent-pairs")

    # Occurrences of frequent pairs; two at neighbouring places make an occurrence of a triple. Rare pairs
    # that the sieve lets pass do no harm: a triple with one of them is as rare, and goes once counted.
    placed = texts.mapInArrow(frequent_pairs(words_sieve, Sieve(pair_keys(pairs))), "w1 long, w2 long, place long, leads boolean, ends boolean")
    placed = work.save(placed, "pair-places")
    after = placed.where("ends").select((F.col("place") - 1).alias("place"), F.col("w2").alias("w3"))
    triples = placed.where("leads").select("place", "w1", "w2").join(after.hint("merge"), "place").groupBy("w1", "w2", "w3").agg(F.count("*").alias("a"))
    triples = work.save(triples.where(F.col("a") >= min_count), "frequent-triples")
    work.discard("pair-places")

    word = lambda k: frequent.select(F.col("key").alias(f"w{k}"), F.col("word").alias(f"word{k}"), F.col("n").alias(f"n{k}"))
    inner = triples.select(F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("pair"), "a")
    inner = inner.groupBy("pair.w1", "pair.w2").agg(F.max("a").alias("longer"))
    apart = pairs.join(inner, ["w1", "w2"], "left").where(F.coalesce(100 * F.col("longer") < longer_share * F.col("a"), F.lit(True)))
    twos = apart.join(word(1), "w1").join(word(2), "w2").select("w1", F.concat_ws(" ", F.col("word1").cast("string"), F.col("word2").cast("string")).alias("phrase"), "a", F.col("n1").alias("l"), F.col("n2").alias("r"))
    twos = twos.withColumn("score", cohesion(F.col("a"), F.col("l"), F.col("r")))

    head = pairs.select("w1", "w2", F.col("a").alias("head"))
    tail = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("tail"))
    threes = triples.join(head, ["w1", "w2"]).join(tail, ["w2", "w3"]).join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
    cuts = [F.struct(cohesion(F.col("a"), F.col(x), F.col(y)).alias("score"), F.lit(k).alias("k"), F.col(x).alias("l"), F.col(y).alias("r")) for k, (x, y) in enumerate((("n1", "tail"), ("head", "n3")))]
    spelled = F.concat_ws(" ", *(F.col(f"word{k}").cast("string") for k in (1, 2, 3)))
    threes = threes.select("w1", spelled.alias("phrase"), "a", F.least(*cuts).alias("cut")).select("w1", "phrase", "a", "cut.l", "cut.r", "cut.score")

    found = twos.unionByName(threes).join(frequent.select(F.col("key").alias("w1"), "lang"), "w1")
    # The best of each salted share first, so that no task ranks all phrases of a language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("lang", salt).orderBy(*order))).where(F.col("place") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(F.col("lang").alias(lang_col), "rank", "phrase", "a", "l", "r", "n", "score")
