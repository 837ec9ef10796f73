"""Exact quantiles equal those of sorted values; merged sketches keep their rank error."""

from __future__ import annotations

import bisect
import datetime
import math
import random
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from featurescreen.operators.binning import equal_freq_cuts, refined_equal_freq_cuts
from featurescreen.operators.order_statistics import exact_quantiles
from featurescreen.operators.sketches import feature_sketches, merged_quantiles, store_sketches, stored_sketches


def test_exact_quantiles_match_sorted_values(spark):
    rng = random.Random(5)
    groups = {
        "even": [rng.random() for _ in range(3000)],
        "heavy": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(2000)],
        "close": [1e9 + rng.randrange(5000) * 2**-22 for _ in range(2000)],
        "tied": [rng.choice([0.0, -0.0, 1.0, 7.0]) for _ in range(500)],
        "infinite": [-math.inf, math.inf, 1.7e308, -1.7e308, *range(50)],
        "single": [4.0],
        "none": [],
    }
    rows = [(name, float(v)) for name, values in groups.items() for v in values] + [(name, None) for name in groups]
    got = {(r["feature"], r["k"]): r["value"] for r in exact_quantiles(spark.createDataFrame(rows, "feature string, value double"), ["feature"], 10).collect()}
    want = {(name, k): sorted(values)[-(-k * len(values) // 10) - 1] for name, values in groups.items() if values for k in range(1, 10)}
    assert got == want


def test_exact_quantiles_of_no_rows(spark):
    assert exact_quantiles(spark.createDataFrame([], "feature string, value double"), ["feature"], 4).count() == 0


def test_refined_cuts_equal_those_from_value_counts(spark):
    rng = random.Random(2)
    draw = {"wide": rng.random, "ten": lambda: float(rng.randrange(10)), "eleven": lambda: float(rng.randrange(11)), "lopsided": lambda: max(0.0, rng.gauss(0, 1)),
            "constant": lambda: 3.0, "missing": lambda: rng.choice([None, -9999.0])}
    rows = spark.createDataFrame([(f, make()) for f, make in draw.items() for _ in range(1500)], "feature string, value double")
    counted = equal_freq_cuts(rows.groupBy("feature", "value").agg(F.count("*").alias("n_lab")), list(draw), 10, -9999.0)
    refined = refined_equal_freq_cuts(rows, list(draw), 10, -9999.0)
    assert sorted(map(tuple, refined.collect())) == sorted(map(tuple, counted.collect()))


def test_merged_sketches_keep_their_rank_error(spark):
    rng = random.Random(8)
    start = datetime.date(2024, 1, 30)
    rows = [(start + datetime.timedelta(days=rng.randrange(4)), rng.lognormvariate(0, 3), None) for _ in range(20000)]
    df = spark.createDataFrame(rows, "d date, a double, b int")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    early = F.col("d") < F.lit(datetime.date(2024, 2, 1))
    for batch, part in (("early", early), ("late", ~early)):
        store_sketches(feature_sketches(df.where(part), ["a", "b"], F.col("d")), path, batch)
    with pytest.raises(AnalysisException):
        store_sketches(feature_sketches(df.where(early), ["a", "b"], F.col("d")), path, "early")
    shares = [0.1, 0.5, 0.9]
    for period, of in ((F.trunc("day", "month"), lambda d: d.replace(day=1)), (F.lit("all"), lambda d: "all")):
        found = merged_quantiles(stored_sketches(spark, path), period, shares).collect()
        assert len(found) == 2 * len({of(d) for d, _, _ in rows})
        for r in found:
            values = sorted(a for d, a, _ in rows if of(d) == r["period"])
            assert r["n_rows"] == len(values)
            if r["feature"] == "b":
                assert r["n_missing"] == len(values) and r["quantiles"] is None
                continue
            assert (r["min"], r["max"]) == (values[0], values[-1])
            for share, q in zip(shares, r["quantiles"]):
                assert abs(bisect.bisect(values, q) / len(values) - share) < 0.01
