"""Streams resume from their checkpoints: stopping between files neither loses nor repeats rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from featurescreen.operators.counts import value_counts
from featurescreen.operators.tags import tag_effect
from featurescreen.sources.upload_csv import parse_upload_lines
from featurescreen.streaming import monitors
from featurescreen.streaming.ingest import ingested, start_upload_ingest
from featurescreen.streaming.sinks import change_log_writer, latest, read_log
from featurescreen.sources.tables import read_table


def _parts(spark, df, n, folder):
    """Write ``df`` as ``n`` separate Parquet folders to feed a stream one piece at a time."""
    pieces = df.withColumn("_piece", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    out = []
    for i in range(n):
        path = os.path.join(folder, f"part{i}")
        pieces.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _feed(spark, src, pieces, upto):
    """Make the first ``upto`` pieces visible in the stream's source folder."""
    for i in range(upto):
        target = os.path.join(src, f"p{i}.parquet")
        if not os.path.exists(target):
            files = [f for f in os.listdir(pieces[i]) if f.endswith(".parquet")]
            os.link(os.path.join(pieces[i], files[0]), target)


def test_daily_counts_resume_without_double_counting(spark, small_dir):
    apps = read_table(spark, small_dir, "loan_apps")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pieces = _parts(spark, apps, 3, os.path.join(work, "pieces"))
    src = os.path.join(work, "src")
    os.makedirs(src)
    log, ckpt = os.path.join(work, "log"), os.path.join(work, "ckpt")
    for upto in (1, 3):
        _feed(spark, src, pieces, upto)
        stream = spark.readStream.schema(apps.schema).option("maxFilesPerTrigger", 1).parquet(src)
        monitors.run(monitors.daily_label_counts_agg(stream), log, ckpt, "daily_test", ["applied_date"], every=2)
    got = {r["applied_date"]: (r["n_rows"], r["n_labelled"], r["n_pos"]) for r in monitors.daily_label_counts_result(spark, log).collect()}
    assert len(os.listdir(os.path.join(log, "folded"))) == 1  # made before the third batch
    batch = monitors.daily_label_counts_agg(apps)
    want = {r["applied_date"]: (r["n_rows"], r["n_labelled"], r["n_pos"]) for r in batch.collect()}
    assert got == want


def test_tag_state_matches_batch(spark, small_dir):
    apps = read_table(spark, small_dir, "loan_apps")
    feats = [c for c, t in apps.dtypes if c not in ("app_id", "target") and t not in ("string", "timestamp")]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pieces = _parts(spark, apps, 2, os.path.join(work, "pieces"))
    src = os.path.join(work, "src")
    os.makedirs(src)
    log, ckpt = os.path.join(work, "log"), os.path.join(work, "ckpt")
    for upto in (1, 2):
        _feed(spark, src, pieces, upto)
        stream = spark.readStream.schema(apps.schema).parquet(src)
        monitors.run_tag_counts(stream, feats, "target", -9999.0, log, ckpt, every=1)
    got = sorted(tuple(r) for r in monitors.tag_effect_result(spark, log).collect())
    want = sorted(tuple(r) for r in tag_effect(value_counts(apps, feats, "target"), -9999.0).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4]


def test_upload_ingest_resumes_exactly_once(spark, small_dir):
    lines = read_table(spark, small_dir, "upload_lines")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pieces = _parts(spark, lines, 3, os.path.join(work, "pieces"))
    src = os.path.join(work, "src")
    os.makedirs(src)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    for upto in (2, 3):
        _feed(spark, src, pieces, upto)
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(src)
        start_upload_ingest(stream, table, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in ingested(spark, table).accepted.collect())
    want = sorted(tuple(r) for r in parse_upload_lines(lines).accepted.collect())
    assert got == want


def test_log_reads_a_snapshot_and_the_batches_since(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write = change_log_writer(path, ["k"], every=3)
    for b in range(8):
        for _ in range(1 + (b in (3, 7))):  # two batches are replayed after a failure
            write(spark.createDataFrame([(b % 4, b), (9, b)], "k int, v int"), b)
    assert sorted(map(tuple, latest(spark, path, ["k"]).collect())) == [(0, 4), (1, 5), (2, 6), (3, 7), (9, 7)]
    # The five keys up to the sixth batch, one row each, and two rows for each batch since.
    assert read_log(spark, path).count() == 5 + 2 * 3
