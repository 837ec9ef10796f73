"""Chi-square merged bins from Spark equal a plain-Python merge written from the definition."""

from __future__ import annotations

import random

import pytest

from featurescreen.config import ChiMergeConfig
from featurescreen.operators.binning import chimerge_cuts
from featurescreen.operators.counts import value_counts


def fine_cuts(values: list[float], parts: int) -> list[float]:
    vals = sorted(values)
    n = len(vals)
    distinct = sorted(set(vals))
    if len(distinct) <= parts:
        return distinct[:-1]
    cuts, cum, i = [], 0, 0
    counts = {}
    for v in vals:
        counts[v] = counts.get(v, 0) + 1
    for v in distinct:
        before = cum
        cum += counts[v]
        for k in range(1, parts):
            if before * parts < k * n <= cum * parts and v not in cuts:
                cuts.append(v)
    return [c for c in cuts if c < distinct[-1]]


def chi(a, b):
    tot = sum(a) + sum(b)
    s = 0.0
    for row in (a, b):
        for c in range(2):
            e = sum(row) * (a[c] + b[c]) / tot if tot else 0.0
            if e > 0:
                s += (row[c] - e) ** 2 / e
    return s


def reference_merge(pairs: list[tuple[float, int]], cfg: ChiMergeConfig) -> list[float]:
    values = [v for v, _ in pairs]
    cuts = fine_cuts(values, cfg.start_bins)
    bins = []  # [neg, pos, upper]
    for i in range(len(cuts) + 1):
        lo = cuts[i - 1] if i > 0 else -float("inf")
        hi = cuts[i] if i < len(cuts) else float("inf")
        rows = [t for v, t in pairs if lo < v <= hi]
        bins.append([sum(1 for t in rows if t == 0), sum(1 for t in rows if t == 1), hi])
    bins = [b for b in bins if b[0] + b[1] > 0]
    while len(bins) > 1:
        stats = [chi(bins[i][:2], bins[i + 1][:2]) for i in range(len(bins) - 1)]
        i = min(range(len(stats)), key=lambda k: (stats[k], k))
        if not (stats[i] < cfg.critical_value or len(bins) > cfg.max_bins):
            break
        bins[i] = [bins[i][0] + bins[i + 1][0], bins[i][1] + bins[i + 1][1], bins[i + 1][2]]
        del bins[i + 1]
    total = sum(b[0] + b[1] for b in bins)
    while len(bins) > 1:
        small = [i for i, b in enumerate(bins) if b[0] + b[1] < cfg.min_share * total]
        if not small:
            break
        i = small[0]
        if i == 0:
            j = 1
        elif i == len(bins) - 1:
            j = i - 1
        else:
            j = i - 1 if chi(bins[i - 1][:2], bins[i][:2]) <= chi(bins[i][:2], bins[i + 1][:2]) else i + 1
        a, b = min(i, j), max(i, j)
        bins[a] = [bins[a][0] + bins[b][0], bins[a][1] + bins[b][1], bins[b][2]]
        del bins[b]
    return [b[2] for b in bins[:-1]]


@pytest.mark.parametrize("seed", [1, 7])
def test_chimerge_matches_plain_python(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        x = round(rng.gauss(0, 1), 2)
        t = 1 if rng.random() < (0.05 + 0.3 * (x > 0.8) + 0.1 * (x < -1.5)) else 0
        few = float(rng.choice([1, 2, 3]))
        rows.append((i, x, few, None if i % 17 == 0 else x * 3, t))
    df = spark.createDataFrame(rows, "id int, x double, few double, y double, target int")
    vc = value_counts(df, ["x", "few", "y"], "target")
    got = {r["feature"]: r["cuts"] for r in chimerge_cuts(vc, ["x", "few", "y"], -9999.0).collect()}
    cfg = ChiMergeConfig()
    for f, col in (("x", 1), ("few", 2), ("y", 3)):
        pairs = [(r[col], r[4]) for r in rows if r[col] is not None]
        assert got[f] == pytest.approx(reference_merge(pairs, cfg)), f
