"""The shingle join against comparing all pairs of small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from featurescreen.llm.shingle_join import shingle_components
from test_duplicates import ODD, groups


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at, kind = rng.randrange(len(words)), rng.randrange(3)
        words[at : at + (kind > 0)] = [] if kind == 2 and len(words) > 1 else [f"new{rng.randrange(10**6)}"]
    return " ".join(words)


@pytest.mark.parametrize("seed", [1, 2])
def test_shingle_components(documents, seed):
    rng = random.Random(seed)
    make = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    rows, passage, ids = list(ODD), make(60), iter(rng.sample(range(100, 10**6), 1000))
    for size in (5, 6, 8, 9, 10, 13, 17, 25, 38, 40, 70, 150, 151, 400, 900):
        base = make(size)
        rows += [(next(ids), edited(rng, base, rng.randrange(0, 2 + size // 20))) for _ in range(14)]
    rows += [(next(ids), " ".join(make(rng.randrange(2, 60)) + passage + make(rng.randrange(2, 30)))) for _ in range(40)]
    sets = {i: plain_set(t) for i, t in rows if i is not None}
    linked = {a: [b for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])] for a in sets}
    assert sum(map(len, linked.values())) > 2 * len(sets)
    least = groups(sets, linked)
    got = shingle_components(documents(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        i = 5 if r.doc_id is None else r.doc_id  # the row without an id has the text of row 5
        assert (r.n_shingles, r.component_id) == (len(sets[i]), least[i]), r
    assert shingle_components(documents([])).collect() == []
