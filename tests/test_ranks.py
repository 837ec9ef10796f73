"""Bucketed running totals equal a plain cumulative sum, whatever the bucket count."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from featurescreen.operators.ranks import running_totals


@pytest.mark.parametrize("buckets", [1, 3, 64])
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_cumsum(spark, buckets, descending):
    rng = random.Random(buckets)
    rows = {}
    for _ in range(2000):
        g = rng.choice(["a", "b", "c"])
        v = float(rng.choice([rng.randint(0, 30), rng.randint(0, 5000)]))
        rows[(g, v)] = rows.get((g, v), 0) + rng.randint(1, 4)
    df = spark.createDataFrame([(g, v, n) for (g, v), n in rows.items()], "g string, v double, n long")
    got = running_totals(df, ["g"], "v", ["n"], descending=descending, buckets=buckets).toPandas()
    pdf = pd.DataFrame([(g, v, n) for (g, v), n in rows.items()], columns=["g", "v", "n"])
    pdf = pdf.sort_values(["g", "v"], ascending=[True, not descending])
    pdf["cum"] = pdf.groupby("g")["n"].cumsum()
    merged = got.merge(pdf, on=["g", "v", "n"])
    assert len(merged) == len(pdf)
    assert (merged["cum_n"] == merged["cum"]).all()
    assert (merged["before_n"] == merged["cum"] - merged["n"]).all()
