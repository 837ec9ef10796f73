"""The exported columns and the statistics of selected features, recomputed from the sample's rows."""

from __future__ import annotations

import csv
import glob
from collections import Counter

import numpy as np
import pytest

from featurescreen.plans import jobs
from featurescreen.sources import sinks


@pytest.fixture
def run_dir(monkeypatch, tmp_path):
    """Where a job writes its tables."""
    monkeypatch.setattr(sinks, "new_run_dir", lambda root, job: f"{tmp_path}/{job}")
    return tmp_path


def test_exported_csv_holds_the_sample(spark, small_dir, run_dir):
    summary = jobs.export_selected_csv(spark, small_dir).orderBy("position").collect()
    names = [r.column_name for r in summary]
    assert names[0] == "app_id" and names[-1] == "target" and len(names) > 4
    written = []
    for path in glob.glob(f"{run_dir}/export_selected_csv/selected.csv/part-*"):
        with open(path, encoding="utf-8", newline="") as f:
            head, *rows = csv.reader(f)
            assert head == names
            written += rows
    number = lambda v: None if v in (None, "") or v != v else float({"true": 1, "false": 0}.get(v, v))
    kept = Counter(tuple(map(number, r)) for r in written)
    assert kept == Counter(tuple(map(number, r)) for r in jobs._apps(spark, small_dir).select(*names).collect())
    for k, r in enumerate(summary):
        assert r.n_values == sum(n for row, n in kept.items() if row[k] is not None)


def test_statistics_of_selected_features(spark, small_dir):
    got = {r.feature: r for r in jobs.selected_feature_stats(spark, small_dir).collect()}
    rows = jobs.load_named_datasets(spark, small_dir).where("dataset = 'train' and target in (0, 1)").toPandas()
    corr = rows[[*got, "target"]].astype(float).corr()
    assert len(got) > 4
    for f, r in got.items():
        others = corr.loc[f, [g for g in got if g != f]].abs()
        assert r.n_values == rows[f].notna().sum()
        assert np.isclose(r.corr_target, corr.loc[f, "target"]) and np.isclose(r.max_abs_corr, others.max())
