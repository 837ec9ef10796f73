"""Stored quantile sketches: distributions of any period without reading its rows again.

Each day of each feature is one small row with counts, extremes and a KLL sketch. Sketches merge, so
a new day's rows are read once, and months, years or the whole history come from the stored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurescreen.functions.columns import as_double, to_long

SIZE = 400  # KLL's k: a rank is off by less than 0.7 % of the values, in 99 of 100 cases


def feature_sketches(df: DataFrame, features: list[str], day: Column, size: int = SIZE) -> DataFrame:
    """(day, feature, n_rows, n_missing, min, max, sketch); rows without a day have a null one."""
    long = to_long(df.select(day.alias("_day"), *[as_double(df, f).alias(f) for f in features]), features, None, keep=["_day"])
    return long.groupBy(F.col("_day").alias("day"), "feature").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.kll_sketch_agg_double("value", size).alias("sketch"),
    )


def store_sketches(sketches: DataFrame, path: str, batch: str) -> None:
    """Add the sketches of a batch of rows; a batch that is already there raises an error, so none counts twice."""
    sketches.write.mode("error").parquet(f"{path}/batch={batch}")


def stored_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch")


def merged_quantiles(sketches: DataFrame, period: Column, shares: list[float]) -> DataFrame:
    """(period, feature, n_rows, n_missing, min, quantiles, max), with a quantile for each of the ``shares``.

    Late rows of an earlier day are further sketches of that day. Without any value, quantiles are null.
    """
    merged = sketches.groupBy(period.alias("period"), "feature").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_missing").alias("n_missing"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
    )
    quantiles = F.when(F.col("n_rows") > F.col("n_missing"), F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, shares))))
    return merged.select("period", "feature", "n_rows", "n_missing", "min", quantiles.alias("quantiles"), "max")


def rolling_quantiles(sketches: DataFrame, days: int, shares: list[float]) -> DataFrame:
    """(feature, day, n_rows, n_missing, quantiles) of the ``days`` calendar days that end with each stored day.

    Days are cut into blocks as long as the period. Any period is the end of one block and the start of
    the next, and running merges within blocks give both, so each sketch is merged twice however
    long the period is. Without any value, quantiles are null.
    """
    stored = sketches.where("day is not null").groupBy("feature", F.unix_date("day").alias("d")).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_missing").alias("n_missing"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    # A period may start on a day without rows, so days are filled up.
    ends = stored.groupBy("feature").agg(F.min("d").alias("first"), F.max("d").alias("last"))
    grid = ends.select("feature", F.explode(F.sequence(F.col("first") - (days - 1), F.col("last"))).alias("d"))
    every = grid.join(stored, ["feature", "d"], "left").withColumn("block", F.floor(F.col("d") / days))
    block, period = Window.partitionBy("feature", "block"), Window.partitionBy("feature").orderBy("d").rowsBetween(1 - days, 0)
    merged = lambda order: F.kll_merge_agg_double("sketch").over(block.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    ready = every.select(
        "feature", "d", F.col("n_rows").isNotNull().alias("stored"), merged(F.asc("d")).alias("start"), merged(F.desc("d")).alias("rest"),
        F.sum("n_rows").over(period).alias("n_rows"), F.sum("n_missing").over(period).alias("n_missing"),
    )
    # The last day of a block ends a period that is the block itself.
    tails = ready.where(F.pmod("d", F.lit(days)) != 0).select("feature", (F.col("d") + days - 1).alias("d"), "rest")
    both = ready.drop("rest").where("stored").join(tails, ["feature", "d"], "left")
    sketch = F.when(F.col("rest").isNull(), F.col("start")).otherwise(F.kll_sketch_merge_double("start", "rest"))
    quantiles = F.when(F.col("n_rows") > F.col("n_missing"), F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, shares))))
    return both.select("feature", F.date_from_unix_date("d").alias("day"), "n_rows", "n_missing", quantiles.alias("quantiles"))
