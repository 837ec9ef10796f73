"""Toxicity, likelihood, nearest vectors and chat records on small made-up tables."""

from __future__ import annotations

import json
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from featurescreen.llm.chat import canonical, format_chats
from featurescreen.llm.language_model import score_texts
from featurescreen.llm.top_k import BLOCK, QUERIES, Search, block_top, top_k
from featurescreen.llm.toxicity import ToxicityModel, fit_toxicity, maximal_segments, score_toxicity


def test_maximal_segments():
    assert maximal_segments([(0, 2.0), (2, 2.0), (40, 1.0)]) == [(0, 2, 3.5), (40, 40, 1.0)]
    assert maximal_segments([]) == []


def test_many_weak_segments_count_together():
    model, rng = ToxicityModel({}, tail=(0.01, 1.0)), random.Random(4)
    clean, toxic = ([rng.expovariate(1) for _ in range(n)] for n in (1000, 3000))
    assert model.surprise(100_000, clean) < 10
    assert model.surprise(100_000, toxic) > 100


def test_toxicity_of_held_out_texts(spark, documents):
    rng = random.Random(5)
    plain = [f"word{k}" for k in range(80)]
    # "grumblesnark" and "fizzwort" are made up to stand for toxic words.
    rows = [(k, " ".join(rng.choices(plain, k=60) + ["Grumblesnark", "fizzwort!"] * (k % 5 == 0))) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(200)], "doc_id long, toxic int")
    docs = documents([*rows, (500, None), (501, "")])
    got = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert len(got) == 402
    assert all((r.score >= 0.3) == (i % 5 == 0 and i < 500) for i, r in got.items())
    assert got[0].passages[0]["first"] == 60


def test_likelihood(documents):
    rows = [(k, "The cat sat on the mat " * (k % 4 + 1)) for k in range(40)] + [(50, None), (51, "unseen cat"), (52, "")]
    known = Counter(w for i, t in rows if i != 51 for w in [*(t or "").lower().split(), "end"])
    total, scale = sum(known.values()), sum(known.values()) + 0.1 * (len(known) + 1)
    for r in score_texts(documents(rows), "doc_id != 51").collect():
        words = [*(dict(rows)[r.doc_id] or "").lower().split(), "end"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in known for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((known[w] + 0.1) / scale) for w in words))
        assert r.score < 0 and (r.n_tokens < 6 or r.score > r.base_score)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    rows = [(k, [float(x) for x in rng.normal(0, 1, 8)]) for k in range(60)]
    rows += [(k, rows[3][1]) for k in range(60, 90)]  # ties
    odd = [(100, None), (110, [float("nan")] * 8), (120, [1.0, None] * 4), (None, [1.0] * 8), (130, [])]
    got = top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id % 10 = 0", k=5).collect()
    scaled = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    expected = set()
    for q in range(0, 90, 10):
        best = sorted((-sum(a * b for a, b in zip(scaled[q], v)), i) for i, v in scaled.items() if i != q)[:5]
        expected |= {(q, r, i, -s) for r, (s, i) in enumerate(best, start=1)}
    assert {tuple(r) for r in got} == expected


def test_blocks_of_any_size_give_the_best(spark):
    rng = np.random.default_rng(7)
    for n in (1, 2, 5, 6, 39, 700):
        rows, queries = rng.integers(-300, 300, (n, 6)), rng.integers(-300, 300, (9, 6))
        ids, asking = rng.permutation(n), np.arange(9)
        found = list(zip(*(x.tolist() for x in block_top(queries, asking, rows, ids, 3))))
        scores = queries @ rows.T
        want = [(q, i, -s) for q in range(9) for s, i in sorted((-int(scores[q, c]), int(ids[c])) for c in range(n) if ids[c] != q)[:3]]
        assert found == want


def test_scores_reached_in_other_blocks_lose_no_neighbour():
    rng = np.random.default_rng(8)
    rows, ids = rng.integers(-9, 9, (900, 4)), rng.permutation(900)
    search, found = Search(3), []
    for start in range(0, 900, 100):
        block = ids[start : start + 100], rows[start : start + 100]
        for asked in (slice(0, 7), slice(7, 20)):
            data = (np.asarray(x, "<i8").tobytes() for x in (ids[asked], rows[asked], *block))
            found += zip(*(x.tolist() for x in search.meet(4, *data)))
    scores = rows[:20] @ rows.T
    for q in range(20):
        want = sorted((-int(scores[q, c]), int(ids[c])) for c in range(900) if c != q)[:3]
        assert sorted((-s, i) for asking, i, s in found if asking == ids[q])[:3] == want


def test_a_block_of_copies_needs_little_memory():
    rows, queries = np.full((BLOCK, 64), 20), np.full((QUERIES, 64), 20)
    tracemalloc.start()
    found = block_top(queries, np.arange(QUERIES), rows, np.arange(BLOCK) + QUERIES, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found[0]) == 5 * QUERIES and peak < 200e6


def test_calls_follow_what_they_need(spark):
    # Made-up calls that need each other at random, within turns and across them.
    rng, calls = random.Random(9), []
    for conv in range(12):
        names = [f"c{k:02}" for k in range(14)]
        calls += [(conv, rng.choice([None, 1, 2]), name, "look", None, rng.sample(names, rng.choice([0, 0, 1, 2]))) for name in names]
    table = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments map<string, string>, needs array<string>")
    nothing = lambda schema: spark.createDataFrame([], schema)
    got = format_chats(nothing("conv_id long, turn long, role string, text string"), table, nothing("conv_id long, call_id string, content string"), nothing("tool string, parameter string, type string, required boolean")).collect()
    assert len(got) == 12
    for r in got:
        own = {c[2]: (c[1], c[5]) for c in calls if c[0] == r.conv_id}
        depth, changed = {}, True
        while changed:
            changed = False
            for name, (turn, needs) in own.items():
                near = [n for n in needs if own[n][0] == turn]
                if name not in depth and all(n in depth for n in near):
                    depth[name], changed = 1 + max((depth[n] for n in near), default=-1), True
        order = sorted(own, key=lambda name: (own[name][0] or 0, depth.get(name, 99), name))
        assert [m["id"] for m in json.loads(r.messages)] == order


def test_chat_records(spark):
    # The conversation and its tools are made up.
    turns = spark.createDataFrame([(1, 0, "user", 'Say "hi"\n'), (1, 1, "assistant", None), (2, None, None, "x"), (None, 0, "user", "lost")], "conv_id long, turn long, role string, text string")
    calls = [
        (1, 1, "a", "add", {"x": "1", "y": "2.5"}, ["b"]),
        (1, 1, "b", "add", {"x": '"one"', "z": "1"}, ["gone"]),
        (1, 1, "c", "fly", None, ["d"]),
        (1, 1, "d", "add", {"y": "1", "x": "1"}, ["c"]),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments map<string, string>, needs array<string>")
    results = spark.createDataFrame([(1, "a", "3.5"), (1, "zz", "no call")], "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "number", True)], "tool string, parameter string, type string, required boolean")
    got = {r.conv_id: r for r in format_chats(turns, calls, results, schemas).collect()}
    assert (got[1].n_turns, got[1].n_calls, got[1].n_valid, got[1].n_unanswered) == (2, 4, 2, 3)
    said = json.loads(got[1].messages)
    assert [m.get("id", m.get("content")) for m in said] == ['Say "hi"\n', None, "b", "a", "c", "d"]
    assert said[2]["faults"] == ["missing y", "type of x", "unknown z"] and said[4]["faults"] == ["unknown tool"]
    assert said[3]["result"] == "3.5" and said[3]["arguments"] == {"x": 1, "y": 2.5}
    assert json.loads(got[2].messages) == [{"content": "x", "role": None}]
    assert set(got) == {1, 2}


def test_arguments_are_canonical_at_every_depth(spark):
    # Made-up arguments; the last isn't proper JSON.
    given = [("b", ' {"z": [1, {"y":2 , "a": "x \\"q"}], "c": null} '), ("a", " 7 "), ("é", '"t  u"'), ("x", " {oops ")]
    df = spark.createDataFrame([(given,)], "entries array<struct<key: string, value: string>>")
    got = df.select(canonical(F.col("entries")).alias("json")).first().json
    assert got == '{"a":7,"b":{"c":null,"z":[1,{"a":"x \\"q","y":2}]},"x":{oops,"é":"t  u"}'
