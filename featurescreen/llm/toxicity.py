"""Toxic passages as maximal scoring segments over word log-odds, and a calibrated document score."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, lgamma, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurescreen.functions.columns import col
from featurescreen.llm.batches import id_and_text, slices, with_columns, utf8

STEMS = range(4, 9)  # bytes of a word's beginnings, which count like words of their own
PRIOR = 10  # documents' worth of prior for each class, spread over terms as the whole sample is
CAUTION = 1.0  # standard errors taken off a term's log-odds
TOGETHER = 12  # best segments judged by the sharper formula, which holds for few only
BAR = 3.0  # log-odds from which a term counts as toxic, and which is taken off its score
DRIFT = 0.5  # taken off for every other word, so that a passage ends where toxic words do
HELD_TERMS = 500_000
ROWS = 500  # looked at together when whole rows pass through


def terms(word: bytes) -> list[bytes]:
    """The word and its beginnings; a space sets the latter apart, as no word holds one."""
    return [word, *(b" " + word[:n] for n in STEMS if len(word) >= n)]


def maximal_segments(hits: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """First place, last place and score of every maximal scoring segment, in linear time.

    ``hits`` are the places and scores of words that score above zero; all others score -DRIFT.
    """
    found: list[tuple[float, float, int, int]] = []  # sum before, sum after, first, last
    total, last = 0.0, -1
    for place, score in hits:
        before = total - DRIFT * (place - last - 1)
        total, last = before + score, place
        first = place
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][0] >= before:
                k -= 1
            if k < 0 or found[k][1] >= total:
                found.append((before, total, first, place))
                break
            before, first = found[k][0], found[k][2]
            del found[k:]
    return [(a, b, after - before) for before, after, a, b in found]


@dataclass
class ToxicityModel:
    """Scores of toxic terms, the tail of clean texts' best segments, and the calibration of both."""

    scores: dict[bytes, float]
    tail: tuple[float, float] = (1.0, 1.0)  # rate by word, decay by score
    line: tuple[float, float] = (0.0, 1.0)

    def segments(self, text: bytes, memo: dict[bytes, float]) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words and the maximal segments of a text."""
        words = text.lower().split()
        for w in set(words).difference(memo):
            memo[w] = max(0.0, max(self.scores.get(t, 0.0) for t in terms(w)) - BAR)
        return len(words), maximal_segments([(k, s) for k, s in enumerate(map(memo.__getitem__, words)) if s])

    def surprise(self, n_words: int, scores: list[float]) -> float:
        """Minus the log of the chance that a clean text of this length has segments that score as high together.

        The best r segments are judged by their sum, for the r that is the least likely by chance.
        A few are judged by the tail of that sum. For any r up to all segments, a bound is used that
        holds however many there are: those of a clean text that pass the next segment's score are a
        Poisson number, and what each has above it is exponential.
        """
        rate, decay = self.tail
        expected = rate * n_words
        found, total, above = 0.0, 0.0, 0.0
        ranked = [decay * s for s in sorted(scores, reverse=True)]
        for r, (score, following) in enumerate(zip(ranked, [*ranked[1:], 0.0]), start=1):
            if r <= TOGETHER:
                total += score - log(expected)
                if total > 0:
                    found = max(found, total - (r - 1) * log(max(total, 1.0)) + lgamma(r + 1) + lgamma(r))
            above += r * (score - following)
            found = max(found, max(0.0, sqrt(above) - sqrt(expected * exp(-following))) ** 2)
        return found

    def probability(self, surprise: float) -> float:
        return 1 / (1 + exp(-min(50.0, max(-50.0, self.line[0] + self.line[1] * surprise))))


def term_scores(sample: DataFrame) -> dict[bytes, float]:
    """Log-odds of each term between toxic and clean documents, less its uncertainty, where above BAR.

    The prior gives both classes the term at its rate in the whole sample, so a term seen a few
    times only stays near zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())

        def out() -> pa.RecordBatch:
            names = list(counts[0].keys() | counts[1].keys())
            batch = pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), *(pa.array([c[t] for t in names], pa.int64()) for c in counts)], ["term", "clean", "toxic"])
            for c in counts:
                c.clear()
            return batch

        for batch in slices(batches):
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic].update({t for w in set(text.lower().split()) for t in terms(w)} | {b""})
            if len(counts[0]) + len(counts[1]) > HELD_TERMS:
                yield out()
        yield out()

    counts = sample.select("toxic", "text").mapInArrow(run, "term binary, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # The empty term stands in every document and so counts them.
    total = sample.agg(F.count(F.when(F.col("toxic") == 0, 1)), F.count(F.when(F.col("toxic") == 1, 1))).first()
    prior = PRIOR * (F.col("clean") + F.col("toxic")) / max(1, sum(total))
    odds = [F.log((F.col(c) + prior) / (F.lit(n + PRIOR) - F.col(c) - prior + 1)) for c, n in zip(("clean", "toxic"), total)]
    error = F.sqrt(1 / (F.col("clean") + prior) + 1 / (F.col("toxic") + prior))
    scored = counts.where("toxic > 1 and term != X''").select("term", (odds[1] - odds[0] - CAUTION * error).alias("score"))
    return {bytes(r.term): r.score for r in scored.where(F.col("score") > BAR).collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = 20_000) -> ToxicityModel:
    """Learn from the texts of labelled ids: label 1 is toxic, 0 clean; other labels are left out.

    The sample is bounded: of each label, at most ``max_rows / 2`` ids are taken, by hash, so that
    it is small enough to broadcast. Without toxic or without clean texts every score is near zero.
    """
    known = labels.select(col(id_col).alias("id"), col(label_col).cast("int").alias("toxic")).where("id is not null").distinct()
    one = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(max_rows // 2) for k in (0, 1)]
    sample = docs.select(col(id_col).alias("id"), utf8(text_col).alias("text")).join(F.broadcast(one[0].union(one[1])), "id").select("toxic", "text")
    model = ToxicityModel(term_scores(sample))
    rows = find_segments(sample, model).select("id", "n_words", "passages.score").toPandas()
    toxic, n, scores = rows["id"].to_numpy(), rows["n_words"].to_numpy(float), [list(s) for s in rows["score"]]
    if len(set(toxic)) < 2:
        model.line = (-10.0, 0.0)
        return model
    # Segments of clean texts have an exponential tail; half a made-up one keeps it defined.
    clean = [s for t, own in zip(toxic, scores) if not t for s in own]
    model.tail = ((len(clean) + 0.5) / max(1.0, n[toxic == 0].sum()), (len(clean) + 0.5) / (sum(clean) + 0.5))
    surprise = np.array([model.surprise(k, s) for k, s in zip(n, scores)])
    x = np.stack([np.ones(len(n)), surprise], axis=1)
    line = np.zeros(2)
    for _ in range(30):  # logistic regression by Newton steps, the slope held back a little
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (toxic - p) - [0.01 * line[0], line[1]]
        line += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([0.01, 1.0]), slope)
    model.line = (float(line[0]), float(line[1]))
    return model


def find_segments(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """First column (as ``id``), number of words, probability and maximal segments of each text."""
    kind = rows.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[bytes, float] = {}
        for batch in slices(batches):
            if len(memo) > HELD_TERMS:
                memo.clear()
            found = [model.segments(t, memo) for t in batch.column(1).to_pylist()]
            passages = pa.array([[{"first": a, "last": b, "score": s} for a, b, s in f] for _, f in found], pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())])))
            probability = [model.probability(model.surprise(n, [s for _, _, s in f])) for n, f in found]
            yield with_columns(batch, n_words=[n for n, _ in found], probability=probability, passages=passages)

    return rows.mapInArrow(run, f"id {kind}, n_words long, probability double, passages array<struct<first: long, last: long, score: double>>")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, ``score`` (0 to 1, higher: toxic is likelier) and toxic ``passages``.

    A passage has its first and last word (from 0) and its score. Null and empty texts have none
    and get the score of a text without a toxic word.
    """
    out = find_segments(id_and_text(docs, id_col, text_col), model)
    return out.select(F.col("id").alias(id_col), F.col("probability").alias("score"), "passages")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows whose text scores under ``threshold``, with all their columns, in one pass."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[bytes, float] = {}
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                part = batch.slice(k, ROWS)
                if len(memo) > HELD_TERMS:
                    memo.clear()
                found = (model.segments(t or b"", memo) for t in part.column(at).cast(pa.binary()).to_pylist())
                yield part.filter(pa.array([model.probability(model.surprise(n, [s for _, _, s in f])) < threshold for n, f in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
