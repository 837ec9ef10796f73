"""Seeded stratified train/test split with exact sizes, independent of partitioning.

Within each label class (NULL is its own class) rows are ranked by ``md5(seed || ':' || id)`` and
then id; the first ``floor(n * test_size + 0.5)`` rows are the test set. Copies of one id share a
rank, so ids are counted once as groups and ranked with windows per (class, hash-prefix bucket) —
md5 prefixes are uniform, so no class is ranked in one task. Each class then has one boundary
group; its key (three rows in all) is broadcast, and every row decides its side by comparing its
own key. Only the copies inside a boundary group are numbered, spread over salted partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurescreen.functions.columns import col
from featurescreen.operators.ranks import running_totals

SALTS = 64


def split_hash(seed: str, id_column: Column) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), id_column.cast("string")))


def row_key(df: DataFrame) -> Column:
    """A key for rows without an id: the hash of all their values, so only full copies share it."""
    return F.sha2(F.to_json(F.struct(*[col(c).alias(c) for c in df.columns]), {"ignoreNullFields": "false", "timeZone": "UTC"}), 256)


def split_without_id(df: DataFrame, target: str, test_size: float = 0.3, seed: str = "42") -> DataFrame:
    """The input rows with a ``dataset`` column; which side a row is on depends on its values and the seed alone."""
    return split_membership(df.withColumn("_key", row_key(df)), "_key", target, test_size, seed).drop("_key")


def _class_of(target: Column) -> Column:
    return F.coalesce(target.cast("string"), F.lit("null"))


def split_boundaries(df: DataFrame, id_col: str, target: str, test_size: float, seed: str) -> DataFrame:
    """Per class: the boundary group's (hash, id) and how many of its copies go to test."""
    groups = df.groupBy(col(id_col).alias("_id"), _class_of(col(target)).alias("_cls")).agg(
        F.count(F.lit(1)).alias("n")
    )
    groups = groups.withColumn("_h", split_hash(seed, F.col("_id")))
    quota = groups.groupBy("_cls").agg(F.sum("n").alias("_size")).withColumn(
        "_quota", F.floor(F.col("_size") * F.lit(float(test_size)) + F.lit(0.5)).cast("long")
    )
    # 4096 buckets from the first three hex digits of the hash: uniform and order preserving.
    bucket = F.conv(F.substring("_h", 1, 3), 16, 10).cast("int")
    ranked = running_totals(groups, ["_cls"], "_h", ["n"], bucket=bucket, tiebreak=["_id"])
    # Classes are label values, so the quota table has a handful of rows.
    ranked = ranked.join(F.broadcast(quota), "_cls")
    at_boundary = (F.col("before_n") < F.col("_quota")) & (F.col("cum_n") >= F.col("_quota"))
    return ranked.where(at_boundary).select(
        "_cls", F.col("_h").alias("_bh"), F.col("_id").alias("_bid"), (F.col("_quota") - F.col("before_n")).alias("_k")
    )


def split_membership(df: DataFrame, id_col: str, target: str, test_size: float = 0.3, seed: str = "42") -> DataFrame:
    """The input rows with a ``dataset`` column, 'test' or 'train'."""
    bounds = split_boundaries(df, id_col, target, test_size, seed)
    rows = df.withColumn("_cls", _class_of(col(target))).withColumn("_h", split_hash(seed, col(id_col)))
    # At most one boundary row per class: a broadcast of a few rows, never a join of big tables.
    j = rows.join(F.broadcast(bounds), "_cls", "left")
    key_lt = (F.col("_h") < F.col("_bh")) | ((F.col("_h") == F.col("_bh")) & (col(id_col) < F.col("_bid")))
    key_eq = (F.col("_h") == F.col("_bh")) & (col(id_col) == F.col("_bid"))
    side = F.when(F.col("_bh").isNull(), "train").when(key_lt, "test").when(key_eq, "edge").otherwise("train")
    j = j.withColumn("dataset", side)
    decided = j.where(F.col("dataset") != "edge")
    edge = j.where(F.col("dataset") == "edge").withColumn(
        "_salt", F.pmod(F.xxhash64(F.spark_partition_id(), F.monotonically_increasing_id()), F.lit(SALTS))
    )
    per_salt = edge.groupBy("_cls", "_salt").agg(F.count(F.lit(1)).alias("_m"))
    offsets = per_salt.select(
        "_cls",
        "_salt",
        F.coalesce(
            F.sum("_m").over(Window.partitionBy("_cls").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    # Copies are identical rows, so numbering them in any fixed order yields the same result rows.
    numbered = edge.join(F.broadcast(offsets), ["_cls", "_salt"]).withColumn(
        "_r", F.col("_off") + F.row_number().over(Window.partitionBy("_cls", "_salt").orderBy(F.col("_salt")))
    )
    edge_done = numbered.withColumn("dataset", F.when(F.col("_r") <= F.col("_k"), "test").otherwise("train")).drop(
        "_salt", "_off", "_r"
    )
    out = decided.unionByName(edge_done)
    return out.drop("_cls", "_h", "_bh", "_bid", "_k")


def stratified_split(df: DataFrame, id_col: str, target: str, test_size: float = 0.3, seed: str = "42") -> DataFrame:
    """(id, target, dataset): one row per input row."""
    m = split_membership(df.select(col(id_col).alias(id_col), col(target).alias(target)), id_col, target, test_size, seed)
    return m.select(col(id_col), col(target).cast("int").alias(target), "dataset")
