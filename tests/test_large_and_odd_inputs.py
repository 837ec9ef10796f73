"""Inputs that once failed or gave nothing: long quoted lines, huge counts, one-class datasets, far outliers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from featurescreen.functions.stats import woe
from featurescreen.operators.correlation import correlation_pairs
from featurescreen.operators.evaluation import model_metrics
from featurescreen.sources.upload_csv import split_fields, unquote


def test_line_with_many_quotes_splits(spark):
    lines = ['a,"' + '""' * 25_000 + '",b', 'x,"1,5",,"q r"', "p,q", '"a""b,c",d']
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(F.transform(split_fields(F.col("line")), unquote).alias("f")).collect()
    assert [r.f for r in got] == [["a", '"' * 25_000, "b"], ["x", "1,5", "", "q r"], ["p", "q"], ['a"b,c', "d"]]


def test_auc_of_billions_of_rows(spark):
    counts = spark.createDataFrame([("t", 0.1, 4 * 10**9, 10**9), ("t", 0.9, 4 * 10**9, 3 * 10**9)], "dataset string, score double, n long, n_pos long")
    assert abs(model_metrics(counts).first().auc - 0.75) < 1e-12


def test_woe_without_positives_is_null(spark):
    assert spark.range(1).select(woe(*(F.lit(n) for n in (0, 5, 0, 9))).alias("w")).first().w is None


def test_correlation_beside_a_far_outlier(spark):
    x = np.arange(12.0)
    y = x + np.sin(x)
    rows = [(float(a), float(b)) for a, b in zip(x, y)] + [(-1e8, None)]
    got = correlation_pairs(spark.createDataFrame(rows, "x double, y double"), ["x", "y"]).first().corr
    assert abs(got - np.corrcoef(x, y)[0, 1]) < 1e-9


def test_correlations_match_pandas_in_blocks(spark):
    """Columns whose values lie far from zero, or far from their other values only where a partner is missing."""
    rng = np.random.default_rng(3)
    z, n = rng.normal(size=400), 400
    far = np.where(np.arange(n) % 5 < 3, 0.0, 2e9 + 1000 * z)
    table = pd.DataFrame({"far": far, "near": np.where(far == 0, np.nan, 1000 * z + rng.normal(size=n)), "big": 1e9 + z, "flat": np.full(n, 0.1), "rare": np.where(np.arange(n) == 7, 1.0, np.nan)})
    table["half"] = np.where(np.arange(n) % 2 == 0, rng.normal(size=n) - z, np.nan)
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in r) for r in table.to_numpy()], ", ".join(f"{c} double" for c in table)).repartition(5)
    for block in (2, 400):
        got = {(r.feature_1, r.feature_2): r.corr for r in correlation_pairs(df, list(table), block=block).collect()}
        assert len(got) == 30
        for (a, b), r in got.items():
            both = table[[a, b]].dropna()
            centred = both - both.head(1).to_numpy().sum(axis=0)
            want = None if len(both) < 2 or (centred.std() == 0).any() else centred[a].corr(centred[b])
            assert (r is None) == (want is None) and (r is None or abs(r - want) < 1e-7), (a, b, r, want)
            assert r == got[b, a]
    assert got["far", "near"] > 0.99
