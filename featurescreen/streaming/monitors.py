"""Streaming monitors over application rows as they arrive.

Each monitor is a stateful Structured Streaming aggregation whose state lives in the checkpoint,
so a restarted query resumes where it stopped without counting a row twice. Late rows simply
update their day or month: the keys are calendar days or months, so the state stays small without
a watermark and nothing is dropped for arriving late. Results go to a change log (see
``featurescreen.streaming.sinks``) whose newest row per key is the current table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurescreen.functions.columns import col, is_missing, label_ok, to_long
from featurescreen.functions.stats import bin_index, bin_iv, ratio, woe
from featurescreen.streaming.sinks import EVERY, append_once, appended, change_log_writer, latest

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def _start(agg: DataFrame, log_path: str, checkpoint: str, name: str, keys: list[str], every: int, available_now: bool = True):
    writer = agg.writeStream.outputMode("update").foreachBatch(change_log_writer(log_path, keys, every)).option(
        "checkpointLocation", checkpoint
    ).queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ----- daily label counts -----------------------------------------------------------------


def daily_label_counts_agg(stream: DataFrame, ts: str = "applied_at", target: str = "target") -> DataFrame:
    t = col(target)
    return stream.groupBy(utc_date(col(ts)).alias("applied_date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(label_ok(t)).alias("n_labelled"), F.count_if(t == 1).alias("n_pos")
    )


def daily_label_counts_result(spark: SparkSession, log_path: str) -> DataFrame:
    cur = latest(spark, log_path, ["applied_date"])
    return cur.select(
        "applied_date", "n_rows", "n_labelled", "n_pos", ratio(F.col("n_pos"), F.col("n_labelled")).alias("bad_rate")
    )


# ----- policy score calibration ------------------------------------------------------------


def policy_score_monitor_agg(
    stream: DataFrame, score: str = "policy_score", ts: str = "applied_at", target: str = "target"
) -> DataFrame:
    s = col(score).cast("double")
    scored = s.isNotNull() & ~F.isnan(s)
    labelled = scored & label_ok(col(target))
    return stream.groupBy(F.trunc(utc_date(col(ts)), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(scored).alias("n_scored"),
        F.sum(F.when(scored, s)).alias("sum_score"),
        F.count_if(labelled).alias("n_labelled"),
        F.count_if(labelled & (col(target) == 1)).alias("n_pos"),
        F.sum(F.when(labelled, s)).alias("expected_pos"),
    )


def policy_score_monitor_result(spark: SparkSession, log_path: str) -> DataFrame:
    cur = latest(spark, log_path, ["month"])
    return cur.select(
        "month",
        "n_rows",
        "n_scored",
        ratio(F.col("sum_score"), F.col("n_scored")).alias("mean_score"),
        "n_labelled",
        "n_pos",
        "expected_pos",
        ratio(F.col("n_pos"), F.col("n_labelled")).alias("observed_rate"),
    )


# ----- out-of-time bin counts --------------------------------------------------------------


def oot_bin_counts_agg(stream: DataFrame, features: list[str], cuts: DataFrame, target: str, fill_value: float) -> DataFrame:
    """Counts per (feature, bin) of streamed labelled rows in fixed bins (a stream-static join)."""
    long = to_long(stream, features, target).where(label_ok(F.col("_label")))
    # The cuts table is (features x at most nbins-1) numbers, fitted once in batch.
    binned = long.join(F.broadcast(cuts.select("feature", "cuts")), "feature").withColumn(
        "bin",
        F.when(is_missing(F.col("value"), fill_value), F.lit(-1)).otherwise(bin_index(F.col("value"), F.col("cuts"))).cast("int"),
    )
    return binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_label") == 1).alias("n_pos"))


def oot_bin_counts_result(spark: SparkSession, log_path: str) -> DataFrame:
    cur = latest(spark, log_path, ["feature", "bin"]).withColumn("n_neg", F.col("n") - F.col("n_pos"))
    w = Window.partitionBy("feature")
    cur = cur.withColumn("_B", F.sum("n_pos").over(w)).withColumn("_G", F.sum("n_neg").over(w))
    return cur.select(
        "feature",
        "bin",
        "n",
        "n_pos",
        "n_neg",
        woe(F.col("n_pos"), F.col("n_neg"), F.col("_B"), F.col("_G")).alias("woe"),
        bin_iv(F.col("n_pos"), F.col("n_neg"), F.col("_B"), F.col("_G")).alias("bin_iv"),
    )


# ----- tag effect --------------------------------------------------------------------------

TAG_COUNTS = "feature string, value double, n long, n_pos long"


def run_tag_counts(
    stream: DataFrame, features: list[str], target: str, fill_value: float, log_path: str, checkpoint: str, max_values: int = 5, every: int = EVERY
) -> None:
    """Add each micro-batch's counts per (feature, value) to a log, until every input row is processed.

    Counting precedes the shuffle, so a frequent value is one row. A feature with more than ``max_values``
    values in a batch can't be a tag; of it just one value more is stored, which rules it out when read.
    """

    def few(counts: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("feature").orderBy("value"))
        return counts.withColumn("_place", place).where(F.col("_place") <= max_values + 1).drop("_place")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = to_long(batch, features, target).where(label_ok(F.col("_label")))
        value = F.coalesce("value", F.lit(float(fill_value))).alias("value")
        counts = rows.groupBy("feature", value).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_label") == 1).alias("n_pos"))
        append_once(few(counts), log_path, batch_id, ["feature", "value"], few, every)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).queryName("tag_counts")
    writer.trigger(availableNow=True).start().awaitTermination()


def tag_effect_result(spark: SparkSession, log_path: str, max_values: int = 5) -> DataFrame:
    vals = appended(spark, log_path, TAG_COUNTS).groupBy("feature", "value").agg(F.sum("n").alias("n"), F.sum("n_pos").alias("n_pos"))
    per_feature = vals.groupBy("feature").agg(F.count(F.lit(1)).alias("_k"), F.sum("n").alias("_N"), F.sum("n_pos").alias("_B"))
    # One row per feature.
    out = vals.join(F.broadcast(per_feature.where(F.col("_k") <= max_values)), "feature")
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


def run(agg: DataFrame, log_path: str, checkpoint: str, name: str, keys: list[str], every: int = EVERY):
    """Start the query with an available-now trigger and wait until every input row is processed."""
    q = _start(agg, log_path, checkpoint, name, keys, every)
    q.awaitTermination()
    return q
