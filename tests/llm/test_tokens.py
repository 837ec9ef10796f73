"""Codec, token files, packing and segmentation: exact round trips and brute force on made-up texts."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from featurescreen.llm import simple8b
from featurescreen.llm.nbest import PieceLattice, segment_texts
from featurescreen.llm.packing import pack
from featurescreen.llm.storage import Workspace
from featurescreen.llm.token_files import read_token_files, write_token_files

ROWS = [(3, "Two words, it's ÉTÉ."), (1, None), (2, ""), (9, "a b " * 5000), (5, "İ. <|endoftext|> H̱!"), (4, "x\xa0y\x1cz"), (7, "same"), (8, "same")]


def want(path, text, end):
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end]


def test_codec_round_trip():
    rng = np.random.default_rng(1)
    for t in range(60):
        lengths = rng.integers(0, 3000, rng.integers(0, 6))
        values = rng.integers(0, 1 << int(rng.integers(1, 64)), lengths.sum(), dtype=np.uint64)
        if len(values) and t % 3 == 0:
            values[rng.integers(0, len(values), 5)] = 2**64 - 1
        words, blocks = simple8b.encode(values, lengths)
        assert (simple8b.decode(words, blocks, lengths) == values).all()


def test_token_files(spark, documents, word_bpe):
    path = Workspace(spark, "test").path("ids")
    write_token_files(documents(ROWS), path, word_bpe, end_id=1)
    got, start = {r.doc_id: r for r in read_token_files(spark, path).collect()}, 0
    for i, text in sorted(ROWS):
        ids = want(word_bpe, text, 1)
        assert (got[i].start, got[i].n_tokens, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_packing_keeps_every_id_once(documents, word_bpe):
    rows = ROWS + [(100 + k, "w " * random.Random(k).randrange(40)) for k in range(200)]
    got = pack(documents(rows), word_bpe, end_id=2, window=64, group_tokens=500).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        texts[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        assert [x for _, ids in sorted(texts[i]) for x in ids] == want(word_bpe, text, 2)
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist()
        total = sum(n for _, n in pieces)
        assert total <= 64 and total.bit_count() == 1


def test_best_segmentations(documents):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lattice = PieceLattice(model, 5)
    for word in ("▁thing", "☃ing", "▁▁x"):
        costs = []
        for k in range(len(word)):
            for cuts in combinations(range(1, len(word)), k):
                parts = [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)))]
                if all(p in lattice.pieces or len(p) == 1 for p in parts):
                    costs.append(sum(lattice.pieces.get(p)[1] if p in lattice.pieces else 20.0 * len(p.encode()) for p in parts))
        assert np.allclose([c for c, _ in lattice.segment(word)], sorted(costs)[:5])
    got = segment_texts(documents(ROWS), model).collect()
    assert {r.doc_id for r in got} == {i for i, _ in ROWS}
    assert all(bytes(r.decoded).decode() == (dict(ROWS)[r.doc_id] or "") for r in got)
