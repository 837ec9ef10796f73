"""Collocations and the filter audit against plain counting over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np

from featurescreen.llm.collocations import collocations, frequent_pairs
from featurescreen.llm.filter_audit import filter_audit

SCHEMA = "doc_id long, text string, lang string, n int, word string"
ODD = [None, "", " \t\r\n", ".,;", "É été. É été", "x" * 5000, "a  b\tc\x1cd\xa0e"]


def plain_collocations(rows, top):
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                count[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = set()
    for lang, f in count.items():
        frequent, found = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}, []
        for p, a in frequent.items():
            if not any(100 * b >= 50 * a for q, b in frequent.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


def test_collocations(spark):
    rng = random.Random(5)
    vocabulary = [f"W{k}" if k % 3 else f"w{k}é" for k in range(12)]
    text = lambda: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for _ in range(rng.randrange(60)))
    rows = [(rng.choice(["en", "de", None]), text()) for _ in range(150)] + [("en", t) for t in ODD] + [("fr", "New York City hall. " * 40), ("fr", "new day " * 30)]
    docs = spark.createDataFrame([(1, t, lang, 0, "") for lang, t in rows], SCHEMA)
    for top in (15, 2000):
        got = collocations(docs, top=top).collect()
        assert len(got) == len(set(got))
        assert {tuple(r) for r in got} == plain_collocations(rows, top)
    assert collocations(docs.limit(0)).collect() == []


def test_only_pairs_beside_another_are_placed(spark):
    class Any:
        def passes(self, keys):
            return np.ones(len(keys), dtype=bool)

    docs = spark.createDataFrame([("en", "a b. c d e. f"), ("en", "g h"), ("en", "i j k l")], "lang string, text string").coalesce(1)
    texts = docs.selectExpr("lang", "cast(text as binary) as text")
    rows = texts.mapInArrow(frequent_pairs(Any(), Any()), "w1 long, w2 long, place long, leads boolean, ends boolean").collect()
    assert [(r.place, r.leads, r.ends) for r in rows] == [(2, True, False), (3, False, True), (8, True, False), (9, True, True), (10, False, True)]


def plain_audit(rows, labels):
    fails, first = [], {}
    for i, text, _ in rows:
        first[text or ""] = min(first.get(text or "", i), i)
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0d]+", text)
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search(r"[#$%&*|]", text)), i > first[text])
        fails.append({name for name, failed in zip("ABCDE", tests) if failed})
    out = {}
    for part in {p or "" for _, _, p in rows}:
        own = [(f, labels.get(i, (0, 0))) for (i, _, p), f in zip(rows, fails) if (p or "") == part]
        total = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                total[name] += len(gone)
                redundant = sum(name in f for f, _ in own) - len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), redundant, sum(f == {name} for f, _ in own), sum(q == 1 for _, (q, _) in gone), sum(t == 1 for _, (_, t) in gone)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(total[order[step - 1]])
    return {(*key, *values) for key, values in out.items()}


def test_filter_audit(spark):
    rng = random.Random(6)
    words = lambda n, kinds: " ".join(rng.choice(["w%d", "V%d", "é%d"][: rng.randrange(1, 4)]) % rng.randrange(kinds) for _ in range(n))
    texts = ODD + ["a#b"] + [words(rng.choice([5, 199, 200, 260]), rng.choice([40, 5000])) + rng.choice(["", "", " *"]) for _ in range(60)]
    rows = [(k, rng.choice(texts), rng.choice(["en", "de", "", None])) for k in range(150)]
    labels = {k: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in range(0, 150, 2)}
    docs = spark.createDataFrame([(i, t, p, 0, "") for i, t, p in rows], SCHEMA)
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit(docs, marks).collect()
    assert len(got) == 120 * 5 * 3
    assert {tuple(r) for r in got} == plain_audit(rows, labels)
    assert filter_audit(docs.limit(0), marks).collect() == []


def test_filter_audit_of_repeated_and_missing_ids(spark):
    text = "one two " * 150
    docs = spark.createDataFrame([(None, text, "en", 0, ""), (3, text, "en", 0, ""), (3, text, "en", 0, ""), (4, text, "en", 0, "")], SCHEMA)
    marks = spark.createDataFrame([(3, 0, 1), (3, 1, None)], "doc_id long, quality int, toxic int")
    got = {(r.filter_order, r.step): r for r in filter_audit(docs, marks).collect()}
    first = got["EABCD", 1]  # the copies with id 4 and without an id go; both rows with id 3 stay
    assert (first.kept, first.removed, first.toxic_lost) == (2, 2, 0)
    second = got["EBACD", 2]
    assert (second.kept, second.removed, second.redundant, second.good_lost, second.toxic_lost) == (0, 2, 2, 2, 2)
