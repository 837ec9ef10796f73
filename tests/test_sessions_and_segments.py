"""Segments, category texts, upload files, score bands and splits without ids against plain Python on made-up rows."""

from __future__ import annotations

import math
import shutil
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from featurescreen.operators.categories import category_woe
from featurescreen.operators.evaluation import score_stability, segment_metrics
from featurescreen.operators.split import split_without_id
from featurescreen.plans import jobs
from featurescreen.sources.upload_audit import upload_file_audit
from featurescreen.sources.upload_csv import UPLOAD_COLUMNS


def test_category_woe_ignores_case_space_and_accent_encoding(spark):
    rows = [("Köln", 1), ("Köln ", 0), ("köln", 0), ("", 1), (None, 0), ("  ", 0), ("Koln", 0), ("x", None)]
    got = {r["value"]: r for r in category_woe(spark.createDataFrame(rows, "city string, y int"), ["city"], "y").collect()}
    assert {v: (r["n"], r["n_pos"]) for v, r in got.items()} == {"köln": (3, 1), None: (3, 1), "koln": (1, 0)}
    assert got["koln"]["woe"] == pytest.approx(math.log((0.5 / 2) / (1 / 5)))
    assert got["koln"]["total_iv"] == pytest.approx(sum(r["bin_iv"] for r in got.values()))


def test_segment_metrics(spark):
    rows = [("train", p, s, y) for p, s, y in [("A", 0.9, 1), (" a", 0.5, 0), ("a", 0.5, 1), ("A ", 0.1, 0), ("b", 0.3, 1), (None, 0.2, 0), ("b", None, 0)]]
    df = spark.createDataFrame(rows, "dataset string, product string, s double, y int")
    got = {r["segment"]: r for r in segment_metrics(df, "product", "s", "y").collect()}
    assert set(got) == {"a", "b", None}
    assert (got["a"]["n"], got["a"]["auc"], got["a"]["ks"], got["a"]["mean_score"]) == (4, 0.875, 0.5, 0.5)
    assert got["b"]["auc"] is None and got["b"]["ks"] is None and got["b"]["n"] == 1


def test_score_stability(spark):
    train, oot = [k % 37 / 37 for k in range(200)], [k % 11 / 20 for k in range(50)] + [-1.0]
    df = spark.createDataFrame([("train", s) for s in train] + [("oot", s) for s in oot], "dataset string, score double")
    lowest: dict[int, float] = {}
    sizes, later = Counter(), Counter()
    for s in train:
        band = sum(t > s for t in train) * 20 // len(train) + 1
        lowest[band] = min(s, lowest.get(band, s))
        sizes[band] += 1
    for s in oot:
        later[min([b for b in lowest if s >= lowest[b]], default=max(lowest))] += 1
    got = score_stability(df).collect()
    assert {r["band"]: (r["min_score"], r["train_n"], r["oot_n"]) for r in got} == {b: (lowest[b], sizes[b], later[b]) for b in lowest}
    parts = [((later[b] or 0.5) / 51 - sizes[b] / 200) * math.log((later[b] or 0.5) / 51 / (sizes[b] / 200)) for b in lowest]
    assert {round(r["psi"], 9) for r in got} == {round(sum(parts), 9)}


def test_split_without_id(spark):
    # Made-up rows; one of them makes up a third of the table.
    df = spark.createDataFrame([(1, None)] * 50 + [(k, float("nan")) for k in range(100)], "a int, b double").withColumn("y", F.col("a") % 2)
    one, other = (Counter(map(str, split_without_id(d, "y").collect())) for d in (df, df.repartition(7, "a")))
    assert one == other and sum(one.values()) == 150
    sizes = {(r["y"], r["dataset"]): r["count"] for r in split_without_id(df, "y").groupBy("y", "dataset").count().collect()}
    assert sizes[0, "test"] == 15 and sizes[1, "test"] == 30
    assert one != Counter(map(str, split_without_id(df, "y", seed="7").collect()))


def test_upload_file_audit(spark):
    head = ",".join(c for c, _ in UPLOAD_COLUMNS)
    good, bad = "1,2024-01-01 00:00:00,30,1.5,2.5,12,600,0,x,,1", "1,2"
    files = {"b": ["﻿" + head, good + "\r", "", bad], "a": [head, good, "", bad], "c": ["app_id", good], "d": [head]}
    rows = [(f, k, t, datetime(2024, 1, 1 + (f == "a"))) for f, lines in files.items() for k, t in enumerate(lines, start=1)]
    rows.append(("e", 2, good, datetime(2024, 1, 5)))
    got = upload_file_audit(spark.createDataFrame(rows, "file_name string, line_no long, line string, uploaded_at timestamp")).collect()
    assert {r["file_name"]: tuple(r)[2:] for r in got} == {
        "b": (True, 1, 1, 1, None), "a": (True, 1, 1, 1, "b"), "c": (False, 0, 0, 1, None), "d": (True, 0, 0, 0, None), "e": (False, 0, 0, 1, "c"),
    }


def test_stream_jobs_go_on_where_they_stopped(spark, small_dir, tmp_path):
    """A file that arrives between two calls is counted once, and nothing before it again."""
    for name in ("loan_apps", "upload_lines"):
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet" / "one.parquet")
    folder = str(tmp_path)
    tags = sorted(map(tuple, jobs.stream_tag_effect(spark, folder).collect()))
    days = {r["applied_date"]: r["n_rows"] for r in jobs.stream_daily_label_counts(spark, folder).collect()}
    accepted = jobs.stream_upload_ingest(spark, folder).count()
    assert accepted == jobs.load_upload_csv(spark, folder).count() == jobs.stream_upload_ingest(spark, folder).count()
    shutil.copy(f"{small_dir}/loan_apps.parquet", tmp_path / "loan_apps.parquet" / "two.parquet")
    assert {r["applied_date"]: r["n_rows"] for r in jobs.stream_daily_label_counts(spark, folder).collect()} == {d: 2 * n for d, n in days.items()}
    assert sorted((r["feature"], r["value"], r["n"]) for r in jobs.stream_tag_effect(spark, folder).collect()) == [(f, v, 2 * n) for f, v, n, *_ in tags]
