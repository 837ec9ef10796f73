"""The stratified split has exact sizes per class and does not depend on partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from featurescreen.operators.split import stratified_split
from featurescreen.sources.tables import read_table


def test_exact_sizes_and_partition_independence(spark, small_dir):
    apps = read_table(spark, small_dir, "loan_apps")
    a = stratified_split(apps, "app_id", "target", 0.3, "42")
    sizes = {(r["target"], r["dataset"]): r["count"] for r in a.groupBy("target", "dataset").count().collect()}
    for cls in {t for t, _ in sizes}:
        n = sizes.get((cls, "test"), 0) + sizes.get((cls, "train"), 0)
        assert sizes.get((cls, "test"), 0) == math.floor(n * 0.3 + 0.5)
    b = stratified_split(apps.repartition(7, "cust_id"), "app_id", "target", 0.3, "42")
    key = ["app_id", "target", "dataset"]
    assert sorted(a.select(*key).collect()) == sorted(b.select(*key).collect())


def test_copies_of_a_boundary_group_split_exactly(spark):
    # Made-up rows: one id repeated many times so the test quota ends inside its copies.
    rows = [(1, 0)] * 50 + [(i, 0) for i in range(2, 40)]
    df = spark.createDataFrame(rows, "app_id long, target int")
    out = stratified_split(df, "app_id", "target", 0.5, "7")
    assert out.count() == len(rows)
    assert out.where(F.col("dataset") == "test").count() == math.floor(len(rows) * 0.5 + 0.5)
