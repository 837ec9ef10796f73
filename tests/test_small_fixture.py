"""Hand-checked values on twelve rows: bins, WOE and IV, tag lift, AUC and KS, score bands."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from featurescreen import ScreenConfig
from featurescreen.operators import evaluation
from featurescreen.plans.screen import Screen

ROWS = [
    (1, 1, 0, 0.05, 0), (2, 2, 0, 0.10, 0), (3, 2, 0, 0.20, 0), (4, 3, 0, 0.20, 1),
    (5, 4, 1, 0.30, 0), (6, 5, 0, 0.40, 0), (7, 6, 0, 0.50, 0), (8, 7, 1, 0.60, 1),
    (9, 8, 1, 0.70, 1), (10, 9, 1, 0.90, 1), (11, None, None, 0.15, 0), (12, None, None, 0.35, 0),
]


@pytest.fixture(scope="module")
def twelve(spark):
    rows = [(i, None if x is None else float(x), f, s, t) for i, x, f, s, t in ROWS]
    return spark.createDataFrame(rows, "id int, x double, flag int, score double, target int")


@pytest.fixture(scope="module")
def screen(spark, twelve):
    return Screen(spark, table=twelve, cfg=ScreenConfig(id_col="id", nbins=2))


def test_two_bins_cut_at_four(screen):
    cuts = {r["feature"]: r["cuts"] for r in screen.cuts.collect()}
    assert cuts["x"] == [4.0]


def test_bin_counts_woe_and_iv(screen):
    rows = {r["bin"]: r for r in screen.woe.where(F.col("feature") == "x").collect()}
    assert {b: (r["n_neg"], r["n_pos"]) for b, r in rows.items()} == {-1: (2, 0), 0: (4, 1), 1: (2, 3)}
    assert rows[-1]["woe"] == pytest.approx(-0.693147, abs=1e-6)
    assert rows[0]["woe"] == pytest.approx(-0.693147, abs=1e-6)
    assert rows[1]["woe"] == pytest.approx(1.098612, abs=1e-6)
    iv = {r["feature"]: r["iv"] for r in screen.iv.collect()}
    assert iv["x"] == pytest.approx(0.809236, abs=1e-6)


def test_tag_lift_of_flag(screen):
    lift = {r["value"]: r["lift"] for r in screen.tag_effect().where(F.col("feature") == "flag").collect()}
    assert lift == pytest.approx({-9999.0: 0.0, 0.0: 0.5, 1.0: 2.25})
    assert {r["feature"] for r in screen.tag_effect().collect()} == {"flag"}


def test_base_rate(screen):
    summary = screen.dataset_summary().first()
    assert summary["base_rate"] == pytest.approx(4 / 12)


def test_auc_ks_and_three_bands(twelve):
    scored = twelve.withColumn("dataset", F.lit("train"))
    counts = evaluation.score_counts(scored, "score", "target")
    m = evaluation.model_metrics(counts).first()
    assert m["auc"] == pytest.approx(0.859375)
    assert m["ks"] == pytest.approx(0.75)
    roc = evaluation.roc_curve(evaluation.ranked_scores(counts)).collect()
    best = max(roc, key=lambda r: abs(r["tpr"] - r["fpr"]))
    assert best["threshold"] == pytest.approx(0.6)
    bands = evaluation.gains_table(evaluation.ranked_scores(counts), 3).orderBy("band").collect()
    assert [(r["n"], r["n_pos"]) for r in bands] == [(4, 3), (5, 1), (3, 0)]
    assert bands[1]["min_score"] == pytest.approx(0.20)
    assert math.isclose(bands[-1]["cum_recall"], 1.0)
