"""Scorecard, tuned model and three-dataset run: written results recomputed in plain Python."""

from __future__ import annotations

import numpy as np
import pytest

from featurescreen.operators import model
from featurescreen.operators.scorecard import fit_logistic
from featurescreen.plans import jobs
from featurescreen.sources import sinks


@pytest.fixture
def run_dir(monkeypatch, tmp_path):
    """Where a job writes its tables."""
    monkeypatch.setattr(sinks, "new_run_dir", lambda root, job: f"{tmp_path}/{job}")
    return tmp_path


def plain_auc(scores, labels):
    pos, neg = scores[labels == 1], np.sort(scores[labels == 0])
    return (np.searchsorted(neg, pos, "left") + np.searchsorted(neg, pos, "right")).sum() / (2 * len(pos) * len(neg))


def labelled(table):
    rows = table.where("target in (0, 1)").toPandas()
    return {name: (own["score"].to_numpy(), own["target"].to_numpy()) for name, own in rows.groupby("dataset")}


def test_logistic_fit_reaches_the_greatest_likelihood(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 2)).round(1)
    x = np.column_stack([x, x[:, 0] + x[:, 1]])  # a third column that adds nothing
    y = (rng.random(300) < 1 / (1 + np.exp(1 - 2 * x[:, 0]))).astype(int)
    table = spark.createDataFrame([(r.tolist(), 1, int(t)) for r, t in zip(x, y)], "x array<double>, n long, n_pos long")
    weights = fit_logistic(table.repartition(3), 3)
    design = np.column_stack([np.ones(300), x])
    p = 1 / (1 + np.exp(-design @ weights))
    assert np.abs(design.T @ (y - p)).max() < 1e-5  # no direction raises the likelihood
    with pytest.raises(ValueError):
        fit_logistic(table.where("n_pos = 0"), 3)


def test_scorecard(spark, small_dir, run_dir):
    card = jobs.woe_scorecard(spark, small_dir).collect()
    assert len({(r.feature, r.bin) for r in card}) == len(card) and len({r.intercept for r in card}) == 1
    assert all(r.points == r.coefficient * r.woe for r in card)
    scores = labelled(spark.read.parquet(f"{run_dir}/woe_scorecard/scores"))
    p, y = scores["train"]
    assert abs(p.sum() - y.sum()) < 1e-4 * y.sum()
    # Scores of train follow from the returned points and the bins that rows fall in.
    features = {r.feature for r in card}
    screen = jobs._single(spark, small_dir)
    cuts = {r.feature: r.cuts for r in screen.cuts.collect() if r.feature in features}
    points = {(r.feature, r.bin): r.points for r in card}
    rows = screen.stacked.where("target in (0, 1)").toPandas()
    z = np.full(len(rows), card[0].intercept)
    for f, own in cuts.items():
        v = rows[f].to_numpy(float)
        place = np.where(np.isnan(v) | (v == -9999), -1, np.searchsorted(own, v, "left"))
        z += [points[f, int(b)] for b in place]
    assert np.allclose(np.sort(1 / (1 + np.exp(-z))), np.sort(p))
    for r in spark.read.parquet(f"{run_dir}/woe_scorecard/metrics").collect():
        assert abs(r.auc - plain_auc(*scores[r.dataset])) < 1e-9


def test_best_settings_train_the_model(spark, small_dir, run_dir, monkeypatch):
    monkeypatch.setattr(jobs, "_MODELS", {})
    report = {(r.model, r.dataset): r for r in jobs.tuned_model_report(spark, small_dir).collect()}
    assert len(report) == 4
    trials = jobs.tune_model(spark, small_dir).collect()
    best = max(trials, key=lambda t: (t.val_auc, -t.trial))
    assert [t.trial for t in trials if t.is_best] == [best.trial] and len(trials) == 10
    names = ["max_depth", "n_trees", "step_size", "row_rate", "col_rate", "min_leaf"]
    for side in ("train", "oot"):
        assert [report["default", side][c] for c in names] == [4, 30, 0.05, 0.8, 0.8, 1.0]
        assert [report["tuned", side][c] for c in names] == [best[c] for c in names]
    for model in ("default", "tuned"):
        scores = labelled(spark.read.parquet(f"{run_dir}/tuned_model_report/scores").where(f"model = '{model}'"))
        for side, (p, y) in scores.items():
            r = report[model, side]
            assert (r.n, r.n_pos) == (len(y), y.sum()) and abs(r.auc - plain_auc(p, y)) < 1e-9
    assert report["default", "train"].auc > 0.6


def test_three_datasets(spark, small_dir, run_dir):
    rows = jobs.three_dataset_report(spark, small_dir).toPandas()
    assert (rows.groupby(["feature", "bin"])["dataset"].nunique() == 3).all()
    assert np.allclose(rows.groupby(["feature", "dataset"])["share"].sum(), 1)
    split = spark.read.parquet(f"{run_dir}/three_dataset_report/split").where("target in (0, 1)").toPandas()
    train = np.sort(split.loc[split["dataset"] == "train", "loan_amount"].to_numpy())
    # Cut k is the least value that k tenths of train's rows don't exceed.
    cuts = sorted({train[-(-k * len(train) // 10) - 1] for k in range(1, 10)} - {train[-1]})
    oot = jobs._oot(spark, small_dir).where("target in (0, 1)").toPandas()
    parts = {"oot": oot, **dict(list(split.groupby("dataset")))}
    for r in rows[rows["feature"] == "loan_amount"].itertuples():
        own = parts[r.dataset]
        inside = own[np.searchsorted(cuts, own["loan_amount"], "left") == r.bin]
        assert (r.n, r.n_pos) == (len(inside), inside["target"].sum())
        assert abs(r.base_rate - own["target"].mean()) < 1e-12
    ranks = rows.drop_duplicates("feature")["rank"]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_evaluation_reads_counted_scores_only(spark, small_dir):
    assert all("/score_counts/" in f for f in jobs.model_evaluation_report(spark, small_dir).inputFiles())
    _, run = jobs._model_run(spark, small_dir)
    counted = {(r.dataset, r.score): (r.n, r.n_pos) for r in run.counts.collect()}
    for name, (scores, labels) in labelled(run.scores).items():
        for s in np.unique(scores):
            assert counted.pop((name, s)) == ((scores == s).sum(), labels[scores == s].sum())
    assert not counted


def test_fits_on_large_tables_run_one_at_a_time(spark, monkeypatch):
    rng = np.random.default_rng(9)
    rows = spark.createDataFrame([(float(x), int(x + rng.normal() > 0)) for x in rng.normal(size=200)], "x double, target int")
    running, most, plain = [], [], model.gbt_estimator

    def counted(params):
        running.append(1)
        most.append(len(running))
        return plain(params)

    def scored(*args):
        running.pop()
        return plain_score(*args)

    plain_score = model.score
    monkeypatch.setattr(model, "gbt_estimator", counted)
    monkeypatch.setattr(model, "score", scored)
    monkeypatch.setattr(model, "ROWS_IN_MEMORY", 300)
    assert len(model.tune(rows, rows, ["x"], "target", {"random_state": 1}, -9999.0, n_trials=2)) == 2
    assert max(most) == 1
    assert [model.fits_at_once(n, 5) for n in (0, 60, 100, 301)] == [5, 5, 3, 1]


def test_selection_leaves_later_values_uncounted(spark, small_dir, monkeypatch):
    seen = []
    monkeypatch.setattr(jobs, "_MODELS", {})
    monkeypatch.setattr(jobs, "fit_model", lambda screen, path: seen.append(screen))
    with pytest.raises(RuntimeError):
        jobs.train_model(spark, small_dir)
    assert vars(seen[0])["selected"] and "vc" not in vars(seen[0])
