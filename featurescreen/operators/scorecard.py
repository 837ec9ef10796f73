"""A logistic scorecard on weight of evidence: a readable alternative to the boosted trees.

Each feature value is replaced by the weight of evidence (WOE) of its bin. The coefficients are those of
greatest likelihood, without any penalty, found by Newton steps: each step sums the gradient and
the Hessian over the distinct patterns of bins in parallel and solves a system as small as the list
of features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurescreen.functions.columns import as_double, is_missing
from featurescreen.functions.stats import bin_index

STEPS = 50
CLOSE = 1e-9  # share of the positives by which fitted probabilities may still miss them


def woe_values(df: DataFrame, features: list[str], cuts: dict[str, list[float]], woe: dict[tuple[str, int], float], fill_value: float) -> Column:
    """Array of each feature's WOE; a bin without training rows counts as 0."""
    out = []
    for f in features:
        value, own = as_double(df, f), F.array(*(F.lit(float(c)) for c in cuts[f])).cast("array<double>")
        place = F.when(is_missing(value, fill_value), F.lit(-1)).otherwise(bin_index(value, own))
        table = F.array(*(F.lit(float(woe.get((f, b), 0.0))) for b in range(-1, len(cuts[f]) + 1)))
        out.append(F.get(table, place.cast("int") + 1))
    return F.array(*out)


def newton_sums(weights: np.ndarray):
    """Log-likelihood, gradient and Hessian of a task's patterns (x, n, n_pos) in one row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(weights)
        total = np.zeros(1 + k + k * k)
        for pdf in batches:
            if len(pdf):
                x = np.column_stack([np.ones(len(pdf)), np.stack(pdf["x"].to_numpy())])
                n, pos = pdf["n"].to_numpy(float), pdf["n_pos"].to_numpy(float)
                z = x @ weights
                p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
                fit = pos @ z - n @ np.logaddexp(0, z)
                total += np.concatenate([[fit], x.T @ (pos - n * p), ((x * (n * p * (1 - p))[:, None]).T @ x).ravel()])
        yield pd.DataFrame({"s": [total]})

    return run


def fit_logistic(patterns: DataFrame, k: int) -> np.ndarray:
    """Intercept and ``k`` coefficients of greatest likelihood for patterns (x, n, n_pos).

    A step that would lower the likelihood is halved. If a pattern separates the classes there is no
    greatest likelihood; the search then ends after a fixed number of steps, with large coefficients.
    """

    def sums(weights: np.ndarray) -> np.ndarray:
        parts = patterns.mapInPandas(newton_sums(weights), "s array<double>").select(F.posexplode("s"))
        return np.array([r.s for r in parts.groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()])

    total = patterns.agg(F.sum("n_pos").alias("b"), F.sum("n").alias("n")).first()
    if not total.b or total.b == total.n:
        raise ValueError("a scorecard needs labelled rows of both classes")
    weights = np.zeros(k + 1)
    weights[0] = np.log(total.b / (total.n - total.b))
    now = sums(weights)
    for _ in range(STEPS):
        slope, bend = now[1 : k + 2], now[k + 2 :].reshape(k + 1, k + 1)
        if np.abs(slope).max() <= CLOSE * total.b:
            break
        step = np.linalg.lstsq(bend, slope, rcond=None)[0]
        after = sums(weights + step)
        while after[0] < now[0] - 1e-9 * abs(now[0]) and np.abs(step).max() > 1e-12:
            step /= 2
            after = sums(weights + step)
        weights, now = weights + step, after
    return weights


def probability(x: Column, weights: np.ndarray) -> Column:
    """Probability of label 1 for an array of WOE values."""
    z = F.lit(float(weights[0]))
    for k, w in enumerate(weights[1:]):
        z = z + F.lit(float(w)) * x[k]
    return 1 / (1 + F.exp(-z))


def reasons(values: Column, weights: list[float], features: list[str], most: int = 4) -> Column:
    """Names of the features that raise the probability, those with most points first, equal ones by name."""
    points = F.array(*[F.struct((-F.lit(float(w)) * values[k]).alias("less"), F.lit(f).alias("name")) for k, (f, w) in enumerate(zip(features, weights[1:]))])
    return F.transform(F.slice(F.array_sort(F.filter(points, lambda p: p["less"] < 0)), 1, most), lambda p: p["name"])
