"""Calibration, reasons, customers' history, rolling quantiles and swap sets against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurescreen.operators.calibration import block_of, rising_blocks
from featurescreen.operators.history import FEATURES, customer_history
from featurescreen.operators.swaps import swap_set
from featurescreen.plans import jobs, lending
from featurescreen.sources import sinks

START = dt.datetime(2024, 1, 1)


@pytest.fixture
def run_dir(monkeypatch, tmp_path):
    """Where a job writes its tables."""
    monkeypatch.setattr(sinks, "new_run_dir", lambda root, job: f"{tmp_path}/{job}")
    return tmp_path


def plain_history(rows, row):
    """The features of ``row``, by going through all rows."""
    app, cust, at = row[0], row[1], row[2]
    day = dt.timedelta(days=1)
    seen = [r for r in rows if cust is not None and r[1] == cust and r[0] != app and r[2] < at and r[3] <= at]
    amounts = [r[4] for r in seen if r[4] is not None and r[4] == r[4]]
    return (
        len({r[0] for r in seen}),
        len({r[0] for r in seen if at - r[2] <= 30 * day}),
        len({r[0] for r in seen if r[5] == 1 and at - r[2] >= 90 * day}),
        (at - max(r[2] for r in seen)) / day if seen else None,
        max(amounts, default=None),
    )


def test_history_matches_going_through_all_rows(spark):
    rng, rows = random.Random(3), []
    for app in range(150):
        cust = rng.choice([1, 1, 1, 2, 3, None])  # one customer has half of all rows
        for _ in range(rng.choice([1, 1, 1, 2, 3])):  # copies differ, also in their times
            at = START + dt.timedelta(days=rng.randrange(200), hours=rng.choice([0, 0, 7]))
            late = dt.timedelta(days=rng.choice([0, 0, 0, 5, 40]), minutes=rng.choice([0, 3]))
            rows.append((app, cust, at, at + late, rng.choice([None, float("nan"), *map(float, range(100, 110))]), rng.choice([0, 1, None])))
    rows += rng.choices(rows, k=30)
    df = spark.createDataFrame(rows, "app_id long, cust_id long, applied_at timestamp, loaded_at timestamp, loan_amount double, target int")
    got = Counter((r.app_id, r.cust_id, r.applied_at, *(r[f] if f != "days_since_last" or r[f] is None else round(r[f], 9) for f in FEATURES)) for r in customer_history(df).collect())
    want = Counter()
    for r in rows:
        n, recent, bad, last, amount = plain_history(rows, r)
        want[(*r[:3], n, recent, bad, last if last is None else round(last, 9), amount)] += 1
    assert got == want
    assert customer_history(df.limit(0)).count() == 0


def plain_curve(counts):
    """Each score's probability: the greatest over starts of the least over ends of the mean between them."""
    mean = lambda a, b: sum(p for _, _, p in counts[a : b + 1]) / sum(n for _, n, _ in counts[a : b + 1])
    return [max(min(mean(a, b) for b in range(k, len(counts))) for a in range(k + 1)) for k in range(len(counts))]


def test_rising_curve(spark):
    rng = random.Random(4)
    counts = []
    for k in range(60):
        n = rng.randrange(1, 9)
        counts.append((k / 60, n, sum(rng.random() < k / 60 for _ in range(n))))
    blocks = rising_blocks(spark.createDataFrame(counts, "score double, n long, n_pos long").repartition(4)).orderBy("block").collect()
    assert [b.block for b in blocks] == list(range(1, len(blocks) + 1))
    assert all(a.probability < b.probability and a.max_score < b.min_score for a, b in zip(blocks, blocks[1:]))
    found = [next(b.probability for b in blocks if b.min_score <= s <= b.max_score) for s, _, _ in counts]
    assert np.allclose(found, plain_curve(counts))
    asked = spark.createDataFrame([(-1.0,), (0.5,), (9.0,)], "s double").select(block_of(F.col("s"), [0.0, 0.5, 0.7]).alias("b"))
    assert [r.b for r in asked.collect()] == [1, 2, 3]
    assert rising_blocks(spark.createDataFrame([], "score double, n long, n_pos long")).count() == 0


def test_calibration(spark, small_dir, run_dir):
    blocks = {r.block: r for r in lending.score_calibration(spark, small_dir).collect()}
    rows = spark.read.parquet(f"{run_dir}/score_calibration/rows").collect()
    assert {r.probability for r in rows} <= {b.probability for b in blocks.values()}
    for side, n, n_pos in (("train", "n", "n_pos"), ("oot", "oot_n", "oot_pos")):
        own = [r for r in rows if r.dataset == side and r.target in (0, 1)]
        assert Counter(r.block for r in own) == Counter({k: b[n] for k, b in blocks.items() if b[n]})
        assert sum(r.target for r in own) == sum(b[n_pos] for b in blocks.values())


def test_reasons_follow_from_the_scorecard(spark, small_dir, run_dir):
    card = jobs.woe_scorecard(spark, small_dir).collect()
    points = {(r.feature, r.bin): r.points for r in card}
    screen = jobs._single(spark, small_dir)
    cuts = {r.feature: r.cuts for r in screen.cuts.collect() if r.feature in {c.feature for c in card}}
    got = sorted(lending.score_reason_codes(spark, small_dir).collect(), key=lambda r: (r.app_id, r.probability))
    want = []
    for row in jobs._oot(spark, small_dir).collect():
        own = {}
        for f, edges in cuts.items():
            v = None if row[f] is None or row[f] != row[f] or row[f] == -9999 else float(row[f])
            own[f] = points.get((f, -1 if v is None else sum(c < v for c in edges)), 0.0)
        p = 1 / (1 + np.exp(-(card[0].intercept + sum(own.values()))))
        want.append((row.app_id, p, [f for f in sorted(own, key=lambda f: (-own[f], f)) if own[f] > 0][:4]))
    want.sort(key=lambda r: r[:2])
    assert [(r.app_id, r.reasons) for r in got] == [(a, names) for a, _, names in want]
    assert np.allclose([r.probability for r in got], [p for _, p, _ in want])


def test_history_job_writes_information_values(spark, small_dir, run_dir):
    rows = lending.customer_history_features(spark, small_dir)
    assert rows.count() == jobs._apps(spark, small_dir).count() + jobs._oot(spark, small_dir).count()
    values = spark.read.parquet(f"{run_dir}/customer_history_features/information_value").collect()
    assert {r.feature for r in values} == set(FEATURES)


def test_rolling_monitor(spark, small_dir, run_dir):
    got = lending.rolling_feature_monitor(spark, small_dir).toPandas()
    parts = [df.select(F.to_date("applied_at").alias("day"), F.col("bureau_score").cast("double").alias("v")).toPandas() for df in (jobs._apps(spark, small_dir), jobs._oot(spark, small_dir))]
    days = np.concatenate([p["day"].to_numpy("datetime64[D]") for p in parts])
    values = np.concatenate([p["v"].to_numpy() for p in parts])
    assert len(got) == got["feature"].nunique() * len(set(days))
    for r in got[got["feature"] == "bureau_score"].itertuples():
        last = np.datetime64(r.day, "D")
        own = values[(days <= last) & (days > last - 30)]
        known = own[~np.isnan(own) & (own != -9999)]
        assert (r.n_rows, r.n_missing) == (len(own), len(own) - len(known))
        for q, v in ((0.05, r.p05), (0.5, r.median), (0.95, r.p95)):
            if len(known):
                assert v in known and (known <= v).mean() >= q - 0.01 and (known < v).mean() <= q + 0.01


def test_swap_set(spark):
    rng = random.Random(6)
    rows = [(rng.randrange(12) / 12, rng.random(), rng.choice([0, 1, None])) for _ in range(137)]
    got = {(r.approval_pct, r.decision): r for r in swap_set(spark.createDataFrame(rows, "a double, b double, y int"), "a", "b", "y").collect()}
    assert len(got) == 36
    approves = lambda k, s, pct: 100 * sum(r[k] <= s for r in rows) <= pct * len(rows)
    for pct in range(10, 100, 10):
        named = {(True, True): "both", (False, True): "swap_in", (True, False): "swap_out", (False, False): "neither"}
        for fate, name in named.items():
            own = [y for a, b, y in rows if (approves(0, a, pct), approves(1, b, pct)) == fate]
            r = got[pct, name]
            assert (r.n, r.n_labelled, r.n_pos) == (len(own), sum(y is not None for y in own), own.count(1))
            assert r.bad_rate == (r.n_pos / r.n_labelled if r.n_labelled else None)
