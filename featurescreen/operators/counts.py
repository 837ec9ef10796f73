"""The shared value-count aggregate that feeds profiles, tags, bins, WOE and IV.

One pass counts, per (group, feature, value), all rows, labelled rows and positives. Each task counts
the values of a column in many rows at once, so a value held by a third of the table costs one row
for each such stretch, and the table is read once for all features. Spark then adds the counts up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurescreen.functions.columns import as_double, col, label_ok

STRETCH = 100_000  # rows that a task counts at once
COUNTS = ["n", "n_lab", "n_pos"]


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches put together to tables of about ``STRETCH`` rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= STRETCH:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def counter(n_features: int, n_by: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of each feature's values; columns are the groups, whether a row is labelled or positive, the values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in stretches(batches):
            group, firsts = np.zeros(table.num_rows, dtype=np.int64), [0]
            for k in range(n_by):
                codes, _ = pd.factorize(table.column(k).to_pandas(), use_na_sentinel=False)
                _, firsts, group = np.unique(group * (codes.max() + 1) + codes, return_index=True, return_inverse=True)
            labelled, positive = (table.column(n_by + k).to_numpy() for k in (0, 1))
            for k in range(n_features):
                codes, values = pd.factorize(table.column(n_by + 2 + k).to_numpy(), use_na_sentinel=False)
                codes = codes * len(firsts) + group
                counts = [np.bincount(c, minlength=len(values) * len(firsts)) for c in (codes, codes[labelled], codes[positive])]
                found = np.flatnonzero(counts[0])
                by = table.select(range(n_by)).take(pa.array(np.asarray(firsts)[found % len(firsts)])).combine_chunks()
                columns = [*(c.combine_chunks() for c in by.columns), pa.array(np.full(len(found), k, dtype=np.int32))]
                columns += [pa.array(values[found // len(firsts)], from_pandas=True), *(pa.array(c[found]) for c in counts)]
                yield pa.RecordBatch.from_arrays(columns, [*by.column_names, "_feature", "value", *COUNTS])

    return run


def value_counts(
    df: DataFrame,
    features: list[str],
    target: str | None,
    by: Iterable[str] = (),
    value_of=None,
) -> DataFrame:
    """(by..., feature, value, n, n_lab, n_pos); value is a double, NULL for missing (NULL or NaN)."""
    by = list(by)
    label = F.lit(None).cast("int") if target is None else col(target).cast("int")
    flags = [F.coalesce(test, F.lit(False)).alias(name) for name, test in (("_labelled", label_ok(label)), ("_positive", label == 1))]
    make = value_of or as_double
    rows = df.select(*(col(b).alias(b) for b in by), *flags, *(make(df, f).alias(f"_{k}") for k, f in enumerate(features)))
    keys = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[: len(by)])
    parts = rows.mapInArrow(counter(len(features), len(by)), f"{keys}_feature int, value double, n long, n_lab long, n_pos long")
    sums = parts.groupBy(*by, "_feature", "value").agg(*(F.sum(c).alias(c) for c in COUNTS))
    name = F.get(F.array(*map(F.lit, features)), F.col("_feature"))
    return sums.select(*by, name.alias("feature"), "value", *COUNTS)


def feature_frame(spark, features: list[str]) -> DataFrame:
    """One row per feature name, taken from the schema, to keep features that have no counted value."""
    return spark.createDataFrame([(f, i + 1) for i, f in enumerate(features)], "feature string, position int")
