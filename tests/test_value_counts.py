"""Value counts: equal values are counted together before they leave a task, in every group."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa

from featurescreen.operators.counts import counter, value_counts


def test_counts_by_group(spark):
    nan = float("nan")
    rows = [("a", 1, 2.0, 7), ("a", 0, 2.0, None), ("a", None, nan, 7), ("b", 1, None, 7), (None, 1, -0.0, 8), (None, 5, 0.0, 8), ("a", 1, 2.0, 7)]
    df = spark.createDataFrame(rows, "part string, target int, x double, y int")
    want = Counter()
    for part, target, *values in rows:
        for feature, v in zip("xy", values):
            key = (part, feature, None if v is None or v != v else float(v))
            for name, hit in (("n", True), ("n_lab", target in (0, 1)), ("n_pos", target == 1)):
                want[*key, name] += hit
    got = {(r.part, r.feature, r.value, name): r[name] for r in value_counts(df, ["x", "y"], "target", by=["part"]).collect() for name in ("n", "n_lab", "n_pos")}
    assert got == dict(want)


def test_a_task_sends_a_row_for_each_value():
    flags = pa.array([True, False] * 500)
    batch = pa.RecordBatch.from_arrays([flags, flags, pa.array([1.0, 2.0, None, 2.0] * 250)], ["_labelled", "_positive", "_0"])
    (out,) = counter(1, 0)(iter([batch] * 3))
    assert out.to_pydict() == {"_feature": [0] * 3, "value": [1.0, 2.0, None], "n": [750, 1500, 750], "n_lab": [750, 0, 750], "n_pos": [750, 0, 750]}
