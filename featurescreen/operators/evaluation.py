"""Ranking metrics, score bands and curves from one shared score-count aggregate.

Rows are first reduced to (dataset, score, n, n_pos); a hot score or dataset is then one row.
Exact descending running totals come from the bucketed helper, so no dataset is sorted in a single
task. Bands, ROC points, AUC and KS are all read off those totals; the per-band windows run over at
most ``split_num`` rows per dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurescreen.functions.columns import label_ok
from featurescreen.functions.stats import floor_div, ratio
from featurescreen.operators.ranks import running_totals


def score_counts(scored: DataFrame, score: str = "score", target: str = "target") -> DataFrame:
    """(dataset, score, n, n_pos) over rows with a 0/1 label and a score that is neither NULL nor NaN."""
    s = F.col(score).cast("double")
    t = F.col(target)
    rows = scored.where(label_ok(t) & s.isNotNull() & ~F.isnan(s))
    return rows.groupBy("dataset", s.alias("score")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(t == 1).alias("n_pos")
    )


def dataset_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("dataset").agg(F.sum("n").alias("tot_n"), F.sum("n_pos").alias("tot_pos")).withColumn(
        "tot_neg", F.col("tot_n") - F.col("tot_pos")
    )


def ranked_scores(counts: DataFrame) -> DataFrame:
    """Score counts with inclusive/strict running totals from the highest score down, plus totals."""
    rt = running_totals(counts, ["dataset"], "score", ["n", "n_pos"], descending=True)
    # One row per dataset: at most three named datasets.
    return rt.join(F.broadcast(dataset_totals(counts)), "dataset")


def gains_from_bands(banded: DataFrame) -> DataFrame:
    """Per-band and cumulative precision, recall and lift from (dataset, band, score, n, n_pos, tot_n, tot_pos)."""
    g = banded.groupBy("dataset", "band", "tot_n", "tot_pos").agg(
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.sum("n").alias("n"),
        F.sum("n_pos").alias("n_pos"),
    )
    w = Window.partitionBy("dataset").orderBy("band").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = ratio(F.col("tot_pos"), F.col("tot_n"))
    g = g.withColumn("cum_n", F.sum("n").over(w)).withColumn("cum_pos", F.sum("n_pos").over(w))
    return g.select(
        "dataset",
        F.col("band").cast("int").alias("band"),
        "min_score",
        "max_score",
        F.col("n").cast("long").alias("n"),
        F.col("n_pos").cast("long").alias("n_pos"),
        ratio(F.col("n_pos"), F.col("n")).alias("precision"),
        ratio(F.col("n_pos"), F.col("tot_pos")).alias("recall"),
        F.try_divide(ratio(F.col("n_pos"), F.col("n")), base).alias("lift"),
        F.col("cum_n").cast("long").alias("cum_n"),
        F.col("cum_pos").cast("long").alias("cum_pos"),
        ratio(F.col("cum_pos"), F.col("cum_n")).alias("cum_precision"),
        ratio(F.col("cum_pos"), F.col("tot_pos")).alias("cum_recall"),
        F.try_divide(ratio(F.col("cum_pos"), F.col("cum_n")), base).alias("cum_lift"),
    )


def gains_table(ranked: DataFrame, split_num: int = 20) -> DataFrame:
    """Equal-frequency score bands with ties together: band = floor(h * split_num / N) + 1, h the rows
    scoring strictly higher. Empty bands are omitted and not renumbered."""
    band = floor_div(F.col("before_n") * F.lit(split_num), F.col("tot_n")).cast("int") + 1
    return gains_from_bands(ranked.withColumn("band", band))


def approx_bands(rows: DataFrame, split_num: int = 20, accuracy: int = 1000) -> DataFrame:
    """Approximate gains from labelled scored rows (dataset, score, _label) without exact ranks."""
    probs = [1.0 - k / split_num for k in range(1, split_num)]
    edges = rows.groupBy("dataset").agg(F.percentile_approx("score", probs, accuracy).alias("_e"))
    counts = rows.groupBy("dataset", "score").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_label") == 1).alias("n_pos")
    )
    totals = dataset_totals(counts)
    banded = (
        counts.join(F.broadcast(edges), "dataset")
        .withColumn("band", (F.size(F.filter("_e", lambda e: e > F.col("score"))) + 1).cast("int"))
        .join(F.broadcast(totals), "dataset")
    )
    return gains_from_bands(banded)


def roc_curve(ranked: DataFrame) -> DataFrame:
    """(dataset, threshold, fpr, tpr) at every distinct score: shares of each class scoring >= it."""
    return ranked.select(
        "dataset",
        F.col("score").alias("threshold"),
        ratio(F.col("cum_n") - F.col("cum_n_pos"), F.col("tot_neg")).alias("fpr"),
        ratio(F.col("cum_n_pos"), F.col("tot_pos")).alias("tpr"),
    )


def auc_ks(ranked: DataFrame) -> DataFrame:
    """(dataset, n, n_pos, auc, ks): AUC with ties counting half, KS = max |tpr - fpr|."""
    n_neg = F.col("n") - F.col("n_pos")
    neg_below = F.col("tot_neg") - (F.col("cum_n") - F.col("cum_n_pos"))
    pairs = F.col("n_pos").cast("double") * (neg_below.cast("double") + 0.5 * n_neg.cast("double"))
    tpr = ratio(F.col("cum_n_pos"), F.col("tot_pos"))
    fpr = ratio(F.col("cum_n") - F.col("cum_n_pos"), F.col("tot_neg"))
    return ranked.groupBy("dataset", "tot_n", "tot_pos", "tot_neg").agg(
        F.sum(pairs).alias("_pairs"), F.max(F.abs(tpr - fpr)).alias("ks")
    ).select(
        "dataset",
        F.col("tot_n").cast("long").alias("n"),
        F.col("tot_pos").cast("long").alias("n_pos"),
        F.try_divide(F.col("_pairs"), F.col("tot_pos").cast("double") * F.col("tot_neg").cast("double")).alias("auc"),
        "ks",
    )


def threshold_metrics(counts: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """(dataset, accuracy, precision, recall, f1) of the rule score >= cutoff."""
    pred = F.col("score") >= F.lit(cutoff)
    neg = F.col("n") - F.col("n_pos")
    agg = counts.groupBy("dataset").agg(
        F.sum("n").alias("_N"),
        F.sum("n_pos").alias("_B"),
        F.sum(F.when(pred, F.col("n_pos")).otherwise(0)).alias("_tp"),
        F.sum(F.when(pred, F.col("n")).otherwise(0)).alias("_pp"),
        F.sum(F.when(~pred, neg).otherwise(0)).alias("_tn"),
    )
    precision = F.when(F.col("_pp") > 0, ratio(F.col("_tp"), F.col("_pp")))
    recall = ratio(F.col("_tp"), F.col("_B"))
    f1 = F.when(
        precision.isNotNull() & recall.isNotNull() & ((precision + recall) > 0),
        2 * precision * recall / (precision + recall),
    )
    return agg.select(
        "dataset",
        ratio(F.col("_tp") + F.col("_tn"), F.col("_N")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
    )


def model_metrics(counts: DataFrame) -> DataFrame:
    ranked = ranked_scores(counts)
    return auc_ks(ranked).join(threshold_metrics(counts), "dataset").select(
        "dataset", "n", "n_pos", "auc", "ks", "accuracy", "precision", "recall", "f1"
    )


def ks_curve(gains: DataFrame) -> DataFrame:
    """Cumulative class shares per band, their gap, and the peak (lowest band on ties) flagged."""
    w = Window.partitionBy("dataset")
    g = gains.withColumn("_B", F.max("cum_pos").over(w)).withColumn("_N", F.max("cum_n").over(w))
    g = g.select(
        "dataset",
        "band",
        ratio(F.col("cum_pos"), F.col("_B")).alias("cum_pos_share"),
        ratio(F.col("cum_n") - F.col("cum_pos"), F.col("_N") - F.col("_B")).alias("cum_neg_share"),
    ).withColumn("gap", F.abs(F.col("cum_pos_share") - F.col("cum_neg_share")))
    first_peak = Window.partitionBy("dataset").orderBy(F.col("gap").desc_nulls_last(), "band")
    return g.withColumn("is_peak", F.row_number().over(first_peak) == 1)


def lift_curve(gains: DataFrame) -> DataFrame:
    w = Window.partitionBy("dataset")
    g = gains.withColumn("_B", F.max("cum_pos").over(w)).withColumn("_N", F.max("cum_n").over(w))
    return g.select(
        "dataset", "band", ratio(F.col("cum_n"), F.col("_N")).alias("depth"), "lift", "cum_lift",
        ratio(F.col("_B"), F.col("_N")).alias("base_rate"),
    )


def lift_comparison(gains: DataFrame, train: str = "train", other: str = "oot") -> DataFrame:
    """Train's lift per band beside the other dataset's lift for the same band number."""
    t = gains.where(F.col("dataset") == train).select(
        "band", F.col("lift").alias("train_lift"), F.col("cum_lift").alias("train_cum_lift")
    )
    o = gains.where(F.col("dataset") == other).select(
        "band", F.col("lift").alias("oot_lift"), F.col("cum_lift").alias("oot_cum_lift")
    )
    return t.join(o, "band", "left").select("band", "train_lift", "train_cum_lift", "oot_lift", "oot_cum_lift")


def segment_metrics(scored: DataFrame, segment: str, score: str, target: str) -> DataFrame:
    """(dataset, segment, n, n_pos, bad_rate, mean_score, auc, ks) within each segment, case and outer white space aside."""
    name = F.lower(F.regexp_replace(F.col(segment), r"(?U)^\s+|\s+$", ""))
    counts = score_counts(scored.withColumn("dataset", F.struct("dataset", name.alias("segment"))), score, target)
    means = counts.groupBy("dataset").agg((F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("mean_score"))
    return auc_ks(ranked_scores(counts)).join(means, "dataset").select(
        "dataset.dataset", "dataset.segment", "n", "n_pos", ratio(F.col("n_pos"), F.col("n")).alias("bad_rate"), "mean_score", "auc",
        F.when(F.col("auc").isNotNull(), F.col("ks")).alias("ks"),
    )


def score_stability(scores: DataFrame, split_num: int = 20) -> DataFrame:
    """Population stability of ``score`` from 'train' to 'oot' over train's bands of equally many rows.

    A later row belongs to the first band whose lowest train score it reaches, or else to the last band.
    """
    # Every step below reads the counts, so they are kept until the bands are filled.
    counts = scores.groupBy("dataset", "score").agg(F.count(F.lit(1)).alias("n")).persist()
    train = counts.where("dataset = 'train'")
    total = train.agg(F.sum("n")).first()[0]
    ranked = running_totals(train, ["dataset"], "score", ["n"], descending=True)
    band = (floor_div(F.col("before_n") * split_num, F.lit(total)) + 1).cast("int")
    # At most ``split_num`` rows.
    bands = ranked.groupBy(band.alias("band")).agg(F.min("score").alias("min_score"), F.sum("n").alias("train_n")).orderBy("band").collect()
    reached = F.coalesce(*[F.when(F.col("score") >= b["min_score"], b["band"]) for b in bands], F.lit(bands[-1]["band"]))
    later = counts.where("dataset = 'oot'").groupBy(reached.alias("band")).agg(F.sum("n").alias("oot_n"))
    later = scores.sparkSession.createDataFrame(later.collect(), later.schema)
    counts.unpersist()
    table = scores.sparkSession.createDataFrame(bands, "band int, min_score double, train_n long").join(later, "band", "left")
    every = Window.partitionBy(F.lit(0))
    table = table.withColumn("oot_n", F.coalesce("oot_n", F.lit(0))).withColumn("_oot", F.sum("oot_n").over(every))
    t, o = (F.greatest(F.col(n).cast("double"), F.lit(0.5)) / d for n, d in (("train_n", F.lit(total)), ("oot_n", F.col("_oot"))))
    return table.select(
        "band", "min_score", "train_n", "oot_n", ratio(F.col("train_n"), F.lit(total)).alias("train_share"),
        ratio(F.col("oot_n"), F.col("_oot")).alias("oot_share"), ((o - t) * F.ln(o / t)).alias("psi_part"),
    ).withColumn("psi", F.sum("psi_part").over(every))
