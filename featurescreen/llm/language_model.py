"""A log-bilinear language model over words, trained by noise-contrastive estimation.

The model predicts a word's *unit* from the units of the two words before it, then the word among
those of its unit. Frequent words are units of their own; all others share a unit with words that
begin alike, so that an unseen word has one too. Unseen words of a unit count as one outcome, as
in the unigram baseline.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurescreen.llm.batches import id_and_text, slices, with_columns
from featurescreen.llm.storage import Workspace

END = b" "  # ends every text; no word holds a space
SMOOTH = 0.1  # of the baseline's counts
DISCOUNT = 0.7  # taken off a word's count within its unit, for unseen words
OWN_UNITS, UNITS = 600, 1024
HEAD = 100_000  # frequent words whose counts every task holds
HELD_WORDS = 400_000
NOISE = 10.0  # noise words for each word of the corpus
DIMENSIONS, STEPS = 48, 150
SHARE = 0.8  # weight of each context word, as the two tell partly the same


def name_of(word: bytes) -> int:
    """A word's 64-bit name, the same as Spark's xxhash64 gives."""
    name = xxhash.xxh64_intdigest(word, 42)
    return name - (1 << 64) if name >> 63 else name


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def beginning(word: bytes) -> bytes:
    """Words that share it share a unit unless they have their own."""
    return word[:3]


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) of all tokens of a table of (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in slices(batches):
            for text in batch.column(1).to_pylist():
                counts.update(tokens(text))
            if len(counts) > HELD_WORDS:
                yield out()
                counts.clear()
        yield out()

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Corpus totals, the counts of frequent words, and the unit of any word."""

    n_tokens: int
    n_words: int
    head: dict[bytes, int]
    own: dict[bytes, int]  # word to unit
    shared: dict[bytes, int]  # beginning to unit; the last unit takes all others
    unit_tokens: np.ndarray
    unit_words: np.ndarray

    def unit(self, word: bytes) -> int:
        found = self.own.get(word)
        return self.shared.get(beginning(word), UNITS - 1) if found is None else found


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals over all words; only HEAD words and UNITS beginnings reach the driver."""
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(HEAD).toArrow()
    head = dict(zip(top["word"].to_pylist(), top["n"].to_pylist()))
    own = {w: k for k, w in enumerate(sorted({END, *list(head)[: OWN_UNITS - 1]}))}
    others = counts.where(~F.col("word").isin([bytearray(w) for w in own]))
    begins = others.groupBy(F.substring("word", 1, 3).alias("begin")).agg(F.sum("n").alias("n"), F.count("*").alias("words"))
    top = begins.orderBy(F.desc("n"), "begin").limit(UNITS - 1 - len(own)).collect()
    shared = {bytes(r.begin): len(own) + k for k, r in enumerate(top)}
    unit_tokens, unit_words = np.zeros(UNITS), np.zeros(UNITS)
    for w, k in own.items():
        unit_tokens[k], unit_words[k] = head.get(w, 0), 1
    for k, r in enumerate(top, start=len(own)):
        unit_tokens[k], unit_words[k] = r.n, r.words
    unit_tokens[-1], unit_words[-1] = n_tokens - unit_tokens.sum(), n_words - len(own) - sum(r.words for r in top)
    return Vocabulary(n_tokens, n_words, head, own, shared, unit_tokens, np.maximum(unit_words, 1))


def pair_counts(texts: DataFrame, words: Vocabulary) -> np.ndarray:
    """How often each unit stands one (first matrix) and two (second) words after each other unit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, memo, end = np.zeros(2 * UNITS * UNITS, dtype=np.int64), {}, words.own[END]
        for batch in slices(batches, 1 << 20):
            split = [units_of(tokens(t), words, memo) for t in batch.column(1).to_pylist()]
            units = np.fromiter(chain.from_iterable(split), np.int64)
            for lag, before in enumerate(contexts(units, np.array([len(u) for u in split]), end)):
                cells += np.bincount((lag * UNITS + before) * UNITS + units, minlength=len(cells))
        cell = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(cells[cell])], ["cell", "n"])

    # At most 2 * UNITS * UNITS rows, whatever the corpus holds.
    found = texts.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(2 * UNITS * UNITS, dtype=np.float32)
    out[found["cell"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(2, UNITS, UNITS)


def units_of(words: list[bytes], vocabulary: Vocabulary, memo: dict[bytes, int]) -> list[int]:
    if len(memo) > HELD_WORDS:
        memo.clear()
    for w in set(words).difference(memo):
        memo[w] = vocabulary.unit(w)
    return list(map(memo.__getitem__, words))


def contexts(units: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The unit one and two places before each, in texts of the given sizes that each follow two ends."""
    starts = np.cumsum(sizes) - sizes
    one, two = np.roll(units, 1), np.roll(units, 2)
    one[starts] = two[starts] = two[starts[sizes > 1] + 1] = end
    return one, two


def train_pairs(pairs: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scores (context unit, unit) of a log-bilinear model: how much likelier the unit is after the context than at large.

    Noise-contrastive estimation tells the corpus's pairs from NOISE times as many whose second
    unit is drawn from all words. With counts of all pairs, both sides' expectations are exact and
    each step is a few matrix products.
    """
    rng = np.random.default_rng(seed)
    rows, unigram = pairs.sum(axis=1), (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * UNITS)
    total = max(1.0, rows.sum())
    fake = np.outer(NOISE * rows, unigram).astype(np.float32)
    context, target = (rng.normal(0, 0.1, (UNITS, DIMENSIONS)).astype(np.float32) for _ in range(2))
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (context, target)]
    for step in range(1, STEPS + 1):
        # Log-odds of corpus against noise: the model's probability is exp(score) * unigram.
        real = 1 / (1 + NOISE * np.exp(-np.clip(context @ target.T, -15, 15)))
        error = (pairs * (1 - real) - fake * real) / total
        slopes = error @ target - 1e-7 * context, error.T @ context - 1e-7 * target
        for x, slope, (m, v) in zip((context, target), slopes, moments):  # Adam
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            x += 0.05 * (1 - step / (STEPS + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return context @ target.T


@dataclass
class LanguageModel:
    """Normalised log-probabilities of units after two others, as three tables."""

    words: Vocabulary
    bias: np.ndarray
    near: np.ndarray
    far: np.ndarray
    norm: np.ndarray

    @classmethod
    def fit(cls, words: Vocabulary, pairs: np.ndarray) -> LanguageModel:
        bias = np.log((words.unit_tokens + 0.5) / (words.unit_tokens.sum() + 0.5 * UNITS))
        near, far = (SHARE * np.clip(train_pairs(p), -12, 12) for p in pairs)
        # The sum over all units, for every pair of context units at once.
        norm = np.log((np.exp(near + bias)) @ np.exp(far).T)
        return cls(words, *(x.astype(np.float32) for x in (bias, near, far, norm)))

    def score(self, units: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log10 probability of each unit in texts of the given sizes."""
        one, two = contexts(units, sizes, self.words.own[END])
        return (self.bias[units] + self.near[one, units] + self.far[two, units] - self.norm[one, two]) / np.log(10)


class Facts:
    """What a task knows of each word it has met: place in these arrays by word."""

    def __init__(self, words: Vocabulary):
        self.words, self.place = words, {}
        self.unit_log = np.log10(np.maximum(words.unit_tokens, 1))
        self.unseen_log = np.log10(DISCOUNT * words.unit_words)
        self.table = np.empty((HELD_WORDS, 5))
        self.names = np.empty(HELD_WORDS, dtype=np.int64)

    def find(self, flat: list[bytes]) -> np.ndarray:
        new = set(flat).difference(self.place)
        if len(self.place) + len(new) > len(self.table):
            self.place.clear()
            new = set(flat)
            if len(new) > len(self.table):
                self.table, self.names = np.empty((len(new), 5)), np.empty(len(new), dtype=np.int64)
        for k, w in enumerate(new, start=len(self.place)):
            self.place[w] = k
            unit, n = self.words.unit(w), self.words.head.get(w, 0)
            # Unit; known; log10 of the smoothed count; log10 of the share in the unit; 1 if the count is yet to look up.
            if w in self.words.own:
                self.table[k] = unit, n > 0, np.log10(n + SMOOTH), 0, 0
            elif n:
                self.table[k] = unit, 1, np.log10(n + SMOOTH), np.log10(n - DISCOUNT) - self.unit_log[unit], 0
            else:
                self.table[k] = unit, 0, 0, -self.unit_log[unit], 1
                self.names[k] = name_of(w)
        return np.fromiter(map(self.place.__getitem__, flat), np.int64, len(flat))


def score_texts(docs: DataFrame, train: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text, learning from the rows that meet the condition ``train``.

    Columns: the id, ``n_tokens`` (words, A-Z in lower case, and one end), ``n_known`` (those in
    the training rows), ``train_tokens``, ``base_score`` (a smoothed unigram model's) and ``score``.
    Counts cover all training rows; a condition that is null is not met. A null or empty text is
    an end alone. Without training rows every word is unseen and scores are still finite.
    """
    work = Workspace(docs.sparkSession, "language-model")
    texts = id_and_text(docs, id_col, text_col)
    known = id_and_text(docs.where(train), id_col, text_col)
    counts = work.save(word_counts(known), "counts")
    words = vocabulary(counts)
    model = LanguageModel.fit(words, pair_counts(known, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        facts = Facts(model.words)
        for batch in slices(batches, 1 << 20):
            split = [tokens(t) for t in batch.column(1).to_pylist()]
            sizes = np.array([len(ws) for ws in split])
            at = facts.find(list(chain.from_iterable(split)))
            unit, known, base, share, rare = facts.table[at].T
            unit, starts = unit.astype(np.int64), np.cumsum(sizes) - sizes
            known, base, score, n_rare = (np.add.reduceat(x, starts) for x in (known, base, model.score(unit, sizes) + share, rare))
            own = np.flatnonzero(rare)
            lists = pa.StructArray.from_arrays([pa.array(facts.names[at[own]]), pa.array(facts.unseen_log[unit[own]].astype(np.float32))], ["word", "unseen"])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_rare)]).astype(np.int32)), lists)
            yield with_columns(batch, n_tokens=sizes, n_known=known.astype(np.int64), base=base, score=score, rare=lists)

    kind = texts.schema["id"].dataType.simpleString()
    first = texts.mapInArrow(run, f"id {kind}, n_tokens long, n_known long, base double, score double, rare array<struct<word: long, unseen: float>>")
    first = work.save(first.withColumn("row", F.monotonically_increasing_id()), "first")

    # Words outside the frequent ones: their counts are joined, as there may be any number of them.
    rare = first.select("row", F.inline("rare")).join(counts.select(F.xxhash64("word").alias("word"), "n"), "word", "left")
    base = F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)
    score = F.when(F.col("n").isNull(), F.col("unseen").cast("double")).otherwise(F.log10(F.col("n") - DISCOUNT))
    rest = rare.groupBy("row").agg(F.count("n").alias("more_known"), F.sum(base).alias("more_base"), F.sum(score).alias("more_score"))
    total = lambda name: F.col(name) + F.coalesce(f"more_{name.removeprefix('n_')}", F.lit(0))
    scale = float(np.log10(words.n_tokens + SMOOTH * (words.n_words + 1)))
    return first.join(rest, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        total("n_known").alias("n_known"),
        F.lit(words.n_tokens).cast("long").alias("train_tokens"),
        (total("base") - F.col("n_tokens") * scale).alias("base_score"),
        total("score").alias("score"),
    )
