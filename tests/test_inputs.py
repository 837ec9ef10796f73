"""Input rules: named datasets, labels, NaN mixed with NULL, narrow integers, unusual names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from featurescreen import ScreenConfig
from featurescreen.operators.validate import check_labels
from featurescreen.plans.screen import Screen
from featurescreen.sources.tables import InputError, load_table, named_datasets


@pytest.fixture(scope="module")
def tiny(spark):
    rows = [(i, float(i % 7), float("nan") if i % 5 == 0 else None if i % 4 == 0 else float(i), None, i % 3 - 1 if i % 11 else None, i % 2)
            for i in range(1, 60)]
    return spark.createDataFrame(rows, "id int, `a.b` double, `收入 x` double, empty double, small tinyint, target int")


def test_named_dataset_rules(spark, tiny):
    with pytest.raises(InputError):
        named_datasets({"test": tiny})
    with pytest.raises(InputError):
        named_datasets({"train": tiny, "b": tiny, "c": tiny, "d": tiny})
    with pytest.raises(InputError):
        named_datasets({"train": tiny, "oot": tiny.drop("a.b")})
    with pytest.raises(InputError):
        load_table(spark, "/nonexistent/folder/data.csv")


def test_labels_must_be_binary_with_both_classes(spark, tiny):
    with pytest.raises(InputError):
        check_labels(tiny.withColumn("target", F.lit(2)), "target")
    with pytest.raises(InputError):
        check_labels(tiny.withColumn("target", F.lit(0)), "target")


def test_nan_null_all_null_and_tinyint(spark, tiny):
    s = Screen(spark, table=tiny, cfg=ScreenConfig(id_col="id", target="target"))
    prof = {r["feature"]: r for r in s.column_profile().collect()}
    assert set(prof) == {"a.b", "收入 x", "empty", "small", "target"}
    assert prof["收入 x"]["n_missing"] == sum(1 for i in range(1, 60) if i % 5 == 0 or i % 4 == 0)
    assert prof["empty"]["missing_rate"] == 1.0 and prof["empty"]["kind"] == "categorical"
    tags = {(r["feature"], r["value"]) for r in s.tag_effect().collect()}
    assert ("small", -9999.0) in tags
    ledger = {r["feature"]: r["outcome"] for r in s.ledger.collect()}
    assert ledger["empty"] == "missing"


def test_label_with_another_name(spark, tiny):
    df = tiny.withColumnRenamed("target", "bad_flag")
    s = Screen(spark, table=df, cfg=ScreenConfig(id_col=None, target="bad_flag"))
    assert "id" in s.features
    assert {r["feature"] for r in s.iv.collect()} >= {"a.b", "small"}
