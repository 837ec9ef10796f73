"""Tag effect: how well each value of a few-valued feature picks out positive rows.

Missing values are filled with the sentinel first, so "missing" is one of the values. Everything is
derived from the shared value counts; the per-feature window runs over at most a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurescreen.functions.stats import ratio


def tag_counts(vc: DataFrame, fill_value: float) -> DataFrame:
    """(feature, value, n, n_pos) over labelled rows with missing values filled by the sentinel."""
    return (
        vc.where(F.col("n_lab") > 0)
        .withColumn("value", F.coalesce("value", F.lit(float(fill_value))))
        .groupBy("feature", "value")
        .agg(F.sum("n_lab").alias("n"), F.sum("n_pos").alias("n_pos"))
    )


def tag_effect(vc: DataFrame, fill_value: float, max_values: int = 5) -> DataFrame:
    """Hit rate, precision, recall and lift per value of every feature with at most ``max_values`` values."""
    counts = tag_counts(vc, fill_value)
    per_feature = counts.groupBy("feature").agg(
        F.count(F.lit(1)).alias("_k"), F.sum("n").alias("_N"), F.sum("n_pos").alias("_B")
    )
    tags = per_feature.where(F.col("_k") <= max_values)
    out = counts.join(F.broadcast(tags), "feature")
    base = ratio(F.col("_B"), F.col("_N"))
    return out.select(
        "feature",
        "value",
        "n",
        "n_pos",
        ratio(F.col("n"), F.col("_N")).alias("hit_rate"),
        ratio(F.col("n_pos"), F.col("n")).alias("precision"),
        ratio(F.col("n_pos"), F.col("_B")).alias("recall"),
        base.alias("base_rate"),
        F.try_divide(ratio(F.col("n_pos"), F.col("n")), base).alias("lift"),
    )


def tag_summary(vc: DataFrame, fill_value: float, max_values: int, n_lab: int, n_pos: int) -> DataFrame:
    """One row: n_tag_features, n_lift_above_1 and base_rate, from the value counts."""
    counts = tag_counts(vc, fill_value)
    per_feature = counts.groupBy("feature").agg(
        F.count(F.lit(1)).alias("_k"),
        F.max(
            (F.col("n_pos").cast("decimal(38,0)") * F.lit(n_lab).cast("decimal(38,0)"))
            > (F.lit(n_pos).cast("decimal(38,0)") * F.col("n").cast("decimal(38,0)"))
        ).alias("_up"),
    )
    tags = per_feature.where(F.col("_k") <= max_values)
    return tags.agg(
        F.count(F.lit(1)).cast("long").alias("n_tag_features"),
        F.count_if(F.col("_up")).cast("long").alias("n_lift_above_1"),
    ).select(
        "n_tag_features",
        "n_lift_above_1",
        F.try_divide(F.lit(n_pos).cast("double"), F.lit(n_lab).cast("double")).alias("base_rate"),
    )
