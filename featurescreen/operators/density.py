"""Gaussian kernel density of each continuous feature per label class.

Values are counted into equal-width cells (from the shared value counts), and the density at each
grid point is a sum over the cells, evaluated on the JVM with a higher-order ``aggregate`` over each
(feature, class) cell array. A cell array holds at most ``cells`` entries, whatever the table size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def class_density(vc: DataFrame, features: list[str], cells: int = 512, points: int = 128) -> DataFrame:
    """(feature, target, x_index, x, density) over labelled rows, NULL and NaN ignored.

    Bandwidth per class is ``s * n^(-1/5)`` (Scott's rule) with ``s`` the sample standard deviation;
    classes without spread or with fewer than two values, and features with no range, give no rows.
    """
    lab = vc.where(F.col("feature").isin(features) & F.col("value").isNotNull() & (F.col("n_lab") > 0))
    by_class = lab.select(
        "feature", "value", F.inline(F.array(
            F.struct(F.lit(1).alias("target"), F.col("n_pos").alias("w")),
            F.struct(F.lit(0).alias("target"), (F.col("n_lab") - F.col("n_pos")).alias("w")),
        ))
    ).where(F.col("w") > 0)
    rng = lab.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    # Two-pass moments over the (smaller) value counts keep the variance numerically stable.
    means = by_class.groupBy("feature", "target").agg(
        F.sum("w").alias("n"), (F.sum(F.col("w") * F.col("value")) / F.sum("w")).alias("mu")
    )
    spread = (
        by_class.join(F.broadcast(means), ["feature", "target"])
        .groupBy("feature", "target", "n")
        .agg(F.sum(F.col("w") * (F.col("value") - F.col("mu")) ** 2).alias("ss"))
        .withColumn("s", F.sqrt(F.try_divide(F.col("ss"), (F.col("n") - 1).cast("double"))))
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(cells))
    cell = F.least(
        F.floor((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * cells).cast("int"),
        F.lit(cells - 1),
    )
    counted = (
        by_class.join(F.broadcast(rng.where(F.col("hi") > F.col("lo"))), "feature")
        .withColumn("cell", cell)
        .groupBy("feature", "target", "lo", "hi", "cell")
        .agg(F.sum("w").alias("c"))
        .withColumn("m", F.col("lo") + (F.col("cell") + 0.5) * width)
    )
    arrays = counted.groupBy("feature", "target", "lo", "hi").agg(
        F.collect_list(F.struct("m", "c")).alias("cells")
    )
    good = spread.where((F.col("n") >= 2) & (F.col("s") > 0)).select(
        "feature", "target", "n", (F.col("s") * F.pow(F.col("n").cast("double"), -0.2)).alias("h")
    )
    grid = arrays.join(good, ["feature", "target"]).select(
        "feature", "target", "lo", "hi", "n", "h", "cells",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("x_index"),
    )
    x = F.col("lo") + F.col("x_index") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    grid = grid.withColumn("x", x)
    total = F.aggregate(
        "cells",
        F.lit(0.0),
        lambda acc, e: acc + e["c"] * F.exp(-0.5 * ((F.col("x") - e["m"]) / F.col("h")) ** 2),
    )
    return grid.select(
        "feature",
        F.col("target").cast("int").alias("target"),
        F.col("x_index").cast("int").alias("x_index"),
        "x",
        (total * F.lit(INV_SQRT_2PI) / (F.col("n") * F.col("h"))).alias("density"),
    )
