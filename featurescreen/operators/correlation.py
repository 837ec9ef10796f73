"""Pearson correlation over pairwise complete rows.

One aggregate for each pair doesn't scale to wide tables. Instead each task keeps, for a block of
features against another, the count, means, squared deviations and cross products of every pair over
the rows that have both, always about the pair's own means. Such co-moments merge exactly, however
far apart the values of two tasks lie. Wide tables are taken block by block, so no task holds more
than a block's square, and the result stays a distributed table. NULL marks pairs with fewer than two
complete rows or a feature that is constant on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurescreen.functions.columns import as_double

CORR_SCHEMA = "feature_1 string, feature_2 string, corr double"
BLOCK = 400  # features of one block
MOMENTS = ["n", "mean_x", "mean_y", "sq_x", "sq_y", "cross"]

# Squared deviations below this share of the raw sum of squares have lost too many digits to rounding.
CANCELLED = 1e-6


def first_values(x: np.ndarray, has: np.ndarray) -> np.ndarray:
    """The first value of each column that is finite, or 0."""
    if not len(x):
        return np.zeros(x.shape[1])
    first = x[np.argmax(has & np.isfinite(x), axis=0), np.arange(x.shape[1])]
    return np.where(np.isfinite(first), first, 0.0)


def comoments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """`MOMENTS` of each column of ``x`` with each of ``y`` over rows where neither is NaN."""
    has_x, has_y = ~np.isnan(x), ~np.isnan(y)
    # Taken from each column's first value, so that large means cost no digits and constants are exactly zero.
    start_x, start_y = first_values(x, has_x), first_values(y, has_y)
    x, y = x - start_x, y - start_y
    x0, y0, mx, my = np.where(has_x, x, 0.0), np.where(has_y, y, 0.0), has_x.astype(float), has_y.astype(float)
    n, sum_x, sum_y = mx.T @ my, x0.T @ my, mx.T @ y0
    raw_x, raw_y = (x0 * x0).T @ my, mx.T @ (y0 * y0)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_x, mean_y = sum_x / n, sum_y / n
    out = np.nan_to_num(np.stack([n, mean_x, mean_y, raw_x - sum_x * mean_x, raw_y - sum_y * mean_y, x0.T @ y0 - sum_x * mean_y]))
    lost = ((raw_x > 0) & (out[3] <= CANCELLED * raw_x)) | ((raw_y > 0) & (out[4] <= CANCELLED * raw_y))
    for i, j in zip(*np.nonzero((n > 0) & lost)):
        both = has_x[:, i] & has_y[:, j]
        u, v = x[both, i], y[both, j]
        du, dv = u - u[0], v - v[0]  # all zero for a constant
        mu, mv = du.mean(), dv.mean()
        out[1:, i, j] = u[0] + mu, v[0] + mv, ((du - mu) ** 2).sum(), ((dv - mv) ** 2).sum(), ((du - mu) * (dv - mv)).sum()
    out[1] += np.where(n > 0, start_x[:, None], 0.0)
    out[2] += np.where(n > 0, start_y, 0.0)
    return out


def merged(parts: np.ndarray) -> np.ndarray:
    """Co-moments of all rows from those of disjoint sets of rows, stacked along the first axis."""
    n, mean_x, mean_y, sq_x, sq_y, cross = np.moveaxis(parts, 1, 0)
    total = n.sum(axis=0)
    weight = n / np.maximum(total, 1)
    first = np.argmax(n > 0, axis=0)[None]
    ref_x, ref_y = (np.take_along_axis(m, first, 0)[0] for m in (mean_x, mean_y))
    dx, dy = np.where(n > 0, mean_x - ref_x, 0.0), np.where(n > 0, mean_y - ref_y, 0.0)
    mx, my = (weight * dx).sum(axis=0), (weight * dy).sum(axis=0)
    dx, dy = dx - mx, dy - my
    return np.stack([total, ref_x + mx, ref_y + my, (sq_x + n * dx * dx).sum(axis=0), (sq_y + n * dy * dy).sum(axis=0), (cross + n * dx * dy).sum(axis=0)])


def block_moments(left: list[str], width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """One row for each of the ``left`` features, with its co-moments over a task's rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((6, len(left), width))
        for pdf in batches:
            values = pdf.to_numpy(dtype=float)
            total = merged(np.stack([total, comoments(values[:, : len(left)], values[:, len(left) :])]))
        yield pd.DataFrame({"feature_1": left, **{m: list(total[k]) for k, m in enumerate(MOMENTS)}})

    return run


def solver(right: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Correlations of one feature with those on the ``right``, from the co-moments of all tasks."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = np.stack([np.stack(pdf[m].to_list()) for m in MOMENTS], axis=1)
        n, _, _, sq_x, sq_y, cross = merged(parts)
        defined = (n > 1) & (sq_x > 0) & (sq_y > 0)
        r = np.clip(cross / np.where(defined, np.sqrt(sq_x) * np.sqrt(sq_y), 1.0), -1.0, 1.0)
        return pd.DataFrame({"feature_1": pdf["feature_1"].iloc[0], "feature_2": right, "corr": pd.Series(np.where(defined, r, None), dtype=object)})

    return run


def block_pairs(df: DataFrame, left: list[str], right: list[str]) -> DataFrame:
    """(feature_1, feature_2, corr) of each ``left`` feature with each on the ``right``; only their columns are read."""
    values = df.select(*(as_double(df, f).alias(f"_{i}") for i, f in enumerate([*left, *right])))
    schema = "feature_1 string, " + ", ".join(f"{m} array<double>" for m in MOMENTS)
    parts = values.mapInPandas(block_moments(left, len(right)), schema)
    return parts.groupBy("feature_1").applyInPandas(solver(right), CORR_SCHEMA)


def correlation_pairs(df: DataFrame, features: list[str], block: int = BLOCK) -> DataFrame:
    """(feature_1, feature_2, corr) for every ordered pair of different features."""
    out = df.sparkSession.createDataFrame([], CORR_SCHEMA)
    blocks = [features[k : k + block] for k in range(0, len(features), block)]
    for k, left in enumerate(blocks):
        for right in blocks[k:]:
            found = block_pairs(df, left, right)
            out = out.union(found.where("feature_1 < feature_2") if left is right else found)
    # Both orders of a pair carry the same number.
    orders = [F.struct(F.col(a).alias("feature_1"), F.col(b).alias("feature_2"), "corr") for a, b in (("feature_1", "feature_2"), ("feature_2", "feature_1"))]
    return out.select(F.inline(F.array(*orders)))


def correlation_with(df: DataFrame, features: list[str], other: str) -> DataFrame:
    """(feature, corr) of every feature with one other column (e.g. the label), pairwise complete."""
    out = df.sparkSession.createDataFrame([], "feature string, corr double")
    for k in range(0, len(features), BLOCK):
        out = out.union(block_pairs(df, features[k : k + BLOCK], [other]).select("feature_1", "corr"))
    return out


def high_corr_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Each unordered pair once with corr above the threshold (signed), highest first.

    feature_1 is the later name in byte order. The rank window runs over the few listed pairs.
    """
    from pyspark.sql import Window

    hits = pairs.where((F.col("feature_1") > F.col("feature_2")) & (F.col("corr") > F.lit(threshold)))
    order = Window.orderBy(F.col("corr").desc(), "feature_1", "feature_2")
    return hits.select("feature_1", "feature_2", "corr", F.row_number().over(order).cast("int").alias("rank"))
