"""Exact quantiles by histogram refinement: no sort, and no shuffle of distinct values.

Each pass counts the rows in ``WIDTH`` bins of the value range that holds a wanted rank, and keeps the
bin that the rank falls into. Only these counts are shuffled, however many distinct values there are.
Passes alternate between equal steps and equal ratios, so that a few huge values don't slow them down;
a billion different values take four or five.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurescreen.functions.stats import floor_div

WIDTH = 512


def _scaled(v: Column) -> Column:
    """A value on a scale where equal steps are roughly equal ratios; the order stays."""
    return F.signum(v) * F.log1p(F.abs(v))


def _bin(v: Column, lo: Column, hi: Column, by_ratio: bool) -> Column:
    """Order-preserving bin of a value; the ends have bins of their own, so every pass gets somewhere."""
    x, a, b = (_scaled(c) if by_ratio else c for c in (v, lo, hi))
    part = F.nanvl(F.try_divide(x - a, b - a), F.lit(0.0))  # infinite ends leave one bin between them
    inner = F.least(F.floor(F.coalesce(part, F.lit(0.0)) * WIDTH), F.lit(WIDTH - 1)) + 1
    return F.when(v == lo, 0).when(v == hi, WIDTH + 1).otherwise(inner)


def exact_quantiles(rows: DataFrame, keys: list[str], parts: int) -> DataFrame:
    """(keys..., k, value) for k in 1..parts-1: the smallest value v with count(<= v) * parts >= k * count.

    ``rows`` holds the keys and a double ``value``; null values are left out, and so are keys without
    others. Between passes, one row per key and wanted quantile is kept by the driver.
    """
    spark = rows.sparkSession
    rows = rows.where(F.col("value").isNotNull()).select(*keys, (F.col("value") + 0.0).alias("value"))
    whole = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    rank = floor_div(F.col("k") * F.col("n") + (parts - 1), F.lit(parts)).cast("long")
    wanted = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(parts - 1)))).select(*keys, "k", rank.alias("rank"), "lo", "hi")
    schema, state, done, by_ratio = wanted.schema, wanted.collect(), [], False
    while True:
        done += [r for r in state if r["lo"] == r["hi"]]
        state = [r for r in state if r["lo"] != r["hi"]]
        if not state:
            return spark.createDataFrame(done, schema).select(*keys, "k", F.col("lo").alias("value"))
        left = spark.createDataFrame(state, schema)
        # At most ``parts`` ranges per key, none of which overlap.
        ranges = left.select(*keys, "lo", "hi").distinct()
        placed = rows.join(F.broadcast(ranges), keys).where(F.col("value").between(F.col("lo"), F.col("hi")))
        bins = placed.groupBy(*keys, "lo", "hi", _bin(F.col("value"), F.col("lo"), F.col("hi"), by_ratio).alias("bin")).agg(
            F.count("*").alias("n"), F.min("value").alias("least"), F.max("value").alias("most")
        )
        upto = bins.withColumn("upto", F.sum("n").over(Window.partitionBy(*keys, "lo", "hi").orderBy("bin")))
        before = F.col("upto") - F.col("n")
        hit = upto.join(F.broadcast(left), [*keys, "lo", "hi"]).where((F.col("rank") > before) & (F.col("rank") <= F.col("upto")))
        state = hit.select(*keys, "k", (F.col("rank") - before).alias("rank"), F.col("least").alias("lo"), F.col("most").alias("hi")).collect()
        by_ratio = not by_ratio
