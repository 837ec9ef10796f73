"""Exact copies, near-duplicates and repeated passages against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter, defaultdict

import xxhash

from featurescreen.llm.components import connected_components
from featurescreen.llm.exact_copies import exact_copies
from featurescreen.llm.repeats import SLICE, remove_repeats, runs
from featurescreen.llm.simhash import close_prints, near_duplicates
from featurescreen.llm.storage import Workspace

LOWER = {c: c + 32 for c in range(65, 91)}
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one"), (6, "ÉTÉ"), (7, "été"), (7, "été"), (8, "x" * 3000), (9, "X" * 3000), (None, "one")]


def groups(nodes, linked):
    """Smallest member reachable from each node, by plain search."""
    least = {}
    for n in sorted(nodes):
        stack = [n] if n not in least else []
        while stack:
            m = stack.pop()
            if m not in least:
                least[m] = n
                stack += linked[m]
    return least


def test_exact_copies(documents):
    rng = random.Random(1)
    body = [chr(rng.randrange(97, 123)) * 40 for _ in range(4)]
    rows = ODD + [(100 + k, "".join(rng.choice(body) for _ in range(rng.randrange(5)))) for k in range(120)]
    want = defaultdict(list)
    for i, t in rows:
        want[(t or "").translate(LOWER)].append(i)
    got = exact_copies(documents(rows), block_bytes=40).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    expected = set()
    for text, ids in want.items():
        keep = max(i for i in ids if i is not None)
        expected |= {(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids}
    assert {tuple(r) for r in got} == expected
    assert exact_copies(documents([])).collect() == []


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[k : k + 3] for k in range(len(words) - 2)] if len(words) >= 3 else [words] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(documents):
    rng = random.Random(2)
    base = [" ".join(rng.choice("ab cd ef gh ij kl".split()) for _ in range(200)) for _ in range(5)]
    rows = ODD + [(20 + k, f"{rng.choice(base)} end{k % 9}") for k in range(60)]
    prints = {i: plain_fingerprint(t) for i, t in rows if i is not None}
    linked = {a: [b for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2] for a in prints}
    least = groups(prints, linked)
    got = near_duplicates(documents(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        i = 4 if r.doc_id is None else r.doc_id
        assert (r.fingerprint, r.component_id) == (f"{prints[5] if r.doc_id is None else prints[i]:016x}", least[i])
    assert near_duplicates(documents([])).collect() == []


def test_close_prints_reach_every_distance(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(12)]
    prints = list({p for p in prints} | {p ^ sum(1 << b for b in rng.sample(range(64), k % 6)) for k, p in enumerate(prints * 4)})
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    for reach in (1, 2, 3, 4):
        links = close_prints(spark.createDataFrame([(p,) for p in signed], "print long"), reach)
        got = {r.node: r.component for r in connected_components(links, Workspace(spark, "test")).collect()}
        near = {a: [b for b in signed if (signed[a] ^ signed[b]).bit_count() <= reach] for a in signed}
        assert {p: got.get(p, p) for p in signed} == groups(signed, near)


def test_components_of_chains(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, 90), (90, 80), (5, 5), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test")).collect()}
    assert got == {k: 0 for k in range(1, 61)} | {90: 80, 100: 80}


def plain_removal(texts, window):
    seen = Counter(t[k : k + window] for t in texts for k in range(len(t) - window + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - window + 1):
            if seen[t[k : k + window]] > 1:
                gone[k : k + window] = [True] * window
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)))
    return out


def test_remove_repeats(documents):
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [noise(n) for n in (170, 199, 200, 201, 260, 500, 900)]
    rows = ODD + [(50, "ab" * 300), (51, "ab" * 130), (52, passages[-1]), (53, passages[-1])]
    rows += [(60 + k, "".join(noise(rng.randrange(0, 300)) + rng.choice(passages)[rng.randrange(30) :] for _ in range(rng.randrange(1, 5)))) for k in range(60)]
    want = plain_removal([(t or "").encode() for _, t in rows], 200)
    got = remove_repeats(documents(rows)).collect()
    have = Counter((r.doc_id, r.n_bytes, r.n_bytes - len(r.kept), len(r.spans), bytes(r.kept)) for r in got)
    assert have == Counter((i, *w) for (i, _), w in zip(rows, want))
    assert remove_repeats(documents([])).collect() == []


def test_one_slice_of_text_needs_little_memory():
    text = random.Random(1).randbytes(SLICE)
    tracemalloc.start()
    runs([text], 200)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 16 << 20
