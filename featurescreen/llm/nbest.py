"""N-best segmentation of texts into the pieces of a SentencePiece model, and decoding of piece ids.

The lattice of a word's pieces is searched backward by A*: the scores of a forward Viterbi pass
say exactly what the best way to each place costs, so the first complete paths found are the best.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush, nsmallest
from itertools import chain
from operator import itemgetter
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from featurescreen.llm.batches import id_and_text, slices

SPACE = "▁"
UNKNOWN = 20.0  # cost of a byte in a character that no piece holds
LETTERS, MARKS = "[A-Za-zÀ-ÖØ-öø-ÿ]", "!-/:-@"
# Spaces with the word after them, marks that follow a word, and line ends: no piece reaches over their edges.
UNIT = re.compile(rf"{SPACE}*{LETTERS}+(?=[{MARKS}{SPACE}\n]|\Z)|{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+")
CROSSING = re.compile(rf"[^{SPACE}]{SPACE}|\n|{LETTERS}[{MARKS}]")


class PieceLattice:
    """The pieces of a model with their costs, and the best segmentations of words met so far.

    The cost of a piece is minus its log-probability. A BPE model holds merge ranks instead; there
    the piece of rank r costs log(r + 2.7), as word frequencies fall with their rank.
    """

    def __init__(self, path: str, n_best: int, limit: int = 500_000):
        model = SentencePieceProcessor(model_file=path)
        self.n_best, self.limit, self.memo = n_best, limit, {}
        self.pieces, self.bytes, text = Automaton(), {}, [b""] * model.get_piece_size()
        normal = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = pack("<I", i)
                text[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                normal.append((piece, i, model.get_score(i)))
                text[i] = piece.replace(SPACE, " ").encode()
        normal.sort(key=lambda p: -p[2])
        ranked = sum(a[2] - b[2] == 1 for a, b in zip(normal, normal[1:])) > len(normal) / 2
        for rank, (piece, i, score) in enumerate(normal):
            cost = float(np.log(rank + 2.7)) if ranked else -score
            self.pieces.add_word(piece, (len(piece), cost, pack("<I", i)))
        self.pieces.make_automaton()
        self.characters = {p[0] for p in normal if len(p[0]) == 1}
        self.text = pa.array(text, pa.binary())
        if len(self.bytes) < 256 or any(CROSSING.search(p[0]) for p in normal):
            raise ValueError(f"{path}: needs byte pieces for unknown characters, and pieces that stay within words and marks")

    def segment(self, word: str) -> list[tuple[float, bytes]]:
        """Cost and ids (little-endian unsigned 32-bit) of the best segmentations, best first."""
        n, n_best = len(word), self.n_best
        pieces = self.pieces.iter(word)  # every piece in the word, by the place where it ends
        if not self.characters.issuperset(word):
            unknown = ((k, self.spelled(c)) for k, c in enumerate(word) if c not in self.characters)
            pieces = sorted(chain(pieces, unknown), key=itemgetter(0))
        # Both lists go by the place of a path's last character; place -1, the last item of ``best``, is the start.
        into = [[] for _ in range(n)]
        best = [np.inf] * n + [0.0]
        for last, piece in pieces:
            into[last].append(piece)
            total = best[last - piece[0]] + piece[1]
            if total < best[last]:
                best[last] = total
        out: list[tuple[float, bytes]] = []
        # Each open path stands for a whole one of just that cost, so no more than n_best stay open.
        paths = [(best[n - 1], n - 1, 0.0, b"")]
        while paths:
            total, place, behind, ids = paths.pop(0)
            if place >= 0:
                paths += [(best[place - size] + (so_far := behind + cost), place - size, so_far, own + ids) for size, cost, own in into[place]]
                if len(paths) > 1:
                    paths.sort()
                    del paths[n_best - len(out) :]
            else:
                out.append((total, ids))
        return out

    def spelled(self, character: str) -> tuple[int, float, bytes]:
        """A character without a piece of its own, as byte pieces."""
        raw = character.encode()
        return 1, UNKNOWN * len(raw), b"".join(self.bytes[b] for b in raw)

    def words(self, texts: list[str]) -> list[list[str]]:
        split = [UNIT.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = set(chain.from_iterable(split)).difference(self.memo)
        if len(self.memo) + len(new) > self.limit:
            self.memo.clear()
            new = set(chain.from_iterable(split))
        for w in new:
            found = self.segment(w)
            self.memo[w] = (found[0][1], found[0][0], found[1][0] - found[0][0] if len(found) > 1 else np.inf, tuple(found))
        return split

    def encode(self, words: list[str]) -> list[tuple[float, bytes]]:
        """The best segmentations of a whole text whose words are in the memo.

        A text's n best differ from its best one only in the n - 1 words whose second choice costs
        the least more, so combinations of those are searched, cheapest first.
        """
        if not words:
            return [(0.0, b"")]
        first, costs, gaps, found = zip(*map(self.memo.__getitem__, words))
        base = sum(costs)
        places = [k for k in nsmallest(self.n_best - 1, range(len(gaps)), key=gaps.__getitem__) if gaps[k] < np.inf]
        heap, seen, out = [(0.0, (0,) * len(places))], set(), []
        while heap and len(out) < self.n_best:
            more, choice = heappop(heap)
            if choice in seen:
                continue
            seen.add(choice)
            ids = list(first)
            for place, c in zip(places, choice):
                ids[place] = found[place][c][1]
            out.append((base + more, b"".join(ids)))
            for j, c in enumerate(choice):
                options = found[places[j]]
                if c + 1 < len(options):
                    heappush(heap, (more + options[c + 1][0] - options[c][0], (*choice[:j], c + 1, *choice[j + 1 :])))
        return out

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The texts of several lists of piece ids, without the space that encoding puts before each."""
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
        pieces = self.text.take(pa.array(np.frombuffer(b"".join(ids), "<u4")))
        texts = pc.binary_join(pa.LargeListArray.from_arrays(ends, pieces), pa.scalar(b"", pa.binary()))
        return [t[1:] for t in texts.to_pylist()]


@lru_cache(maxsize=2)
def piece_lattice(path: str, n_best: int) -> PieceLattice:
    """One lattice for each model and worker process, kept between tasks."""
    return PieceLattice(path, n_best)


def segment_texts(docs: DataFrame, model: str, n_best: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``n_best`` segmentations of every whole text: id, ``rank`` (from 1), ``log_probability``, ``ids`` and ``decoded``.

    ``ids`` are little-endian unsigned 32-bit integers and ``decoded`` is their text as UTF-8. A text with fewer
    segmentations has fewer rows; a null or empty one has a single row without ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model, n_best)
        names = ["id", "rank", "log_probability", "ids", "decoded"]
        for batch in slices(batches, 1 << 20):
            texts = [t.decode() for t in batch.column(1).to_pylist()]
            found = [lattice.encode(words) for words in lattice.words(texts)]
            at = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            rank, score, ids = zip(*((r, -cost, ids) for f in found for r, (cost, ids) in enumerate(f, start=1)))
            columns = [pa.array(rank, pa.int32()), pa.array(score, pa.float64()), pa.array(ids, pa.binary()), pa.array(lattice.decode(ids), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), *columns], names)

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, rank int, log_probability double, ids binary, decoded binary").withColumnRenamed("id", id_col)
