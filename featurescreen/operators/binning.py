"""Binning of numeric features and the weight-of-evidence statistics built on the bins.

Bins are fitted on the training rows' value counts and stored as one small row per feature
(``feature, cuts``); applying them to any other dataset is a broadcast of that table, so
hold-out rows never move a cut. Missing values (NULL, NaN) and the fill sentinel form bin -1.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurescreen.config import ChiMergeConfig
from featurescreen.functions.columns import is_missing, to_long
from featurescreen.functions.stats import bin_index, bin_iv, ratio, woe
from featurescreen.operators.counts import feature_frame
from featurescreen.operators.order_statistics import exact_quantiles
from featurescreen.operators.ranks import quantile_hits, running_totals

CUTS_SCHEMA = "feature string, cuts array<double>, n_bins int"


def _complete(spark, features: list[str], cuts: DataFrame) -> DataFrame:
    """Every feature gets a row; one with no usable value gets no cuts (a single bin)."""
    empty = F.array().cast("array<double>")
    return (
        feature_frame(spark, features)
        .join(cuts, "feature", "left")
        .select("feature", F.coalesce("cuts", empty).alias("cuts"))
        .withColumn("n_bins", (F.size("cuts") + 1).cast("int"))
    )


def _usable(vc: DataFrame, weight: str, fill_value: float) -> DataFrame:
    return vc.where(~is_missing(F.col("value"), fill_value) & (F.col(weight) > 0)).select(
        "feature", "value", F.col(weight).alias("w")
    )


def equal_freq_cuts(
    vc: DataFrame, features: list[str], nbins: int, fill_value: float, weight: str = "n_lab"
) -> DataFrame:
    """Equal-frequency cuts per feature from a value-count table of the fitting rows.

    With at most ``nbins`` distinct values the cuts are all values but the largest. Otherwise cut k
    is the smallest value whose cumulative count reaches k / nbins of the non-missing rows; equal
    cuts collapse and a cut equal to the maximum is dropped.
    """
    usable = _usable(vc, weight, fill_value)
    stats = usable.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_distinct"), F.sum("w").alias("n_total"), F.max("value").alias("vmax")
    )
    ranked = running_totals(usable, ["feature"], "value", ["w"])
    j = ranked.join(F.broadcast(stats), "feature")
    k_lo, k_hi = quantile_hits(F.col("before_w"), F.col("cum_w"), F.col("n_total"), nbins)
    is_cut = (F.col("value") < F.col("vmax")) & ((F.col("n_distinct") <= nbins) | (k_lo <= k_hi))
    cuts = j.where(is_cut).groupBy("feature").agg(F.array_sort(F.collect_list("value")).alias("cuts"))
    return _complete(vc.sparkSession, features, cuts)


def refined_equal_freq_cuts(df_long: DataFrame, features: list[str], nbins: int, fill_value: float) -> DataFrame:
    """The cuts of `equal_freq_cuts` from (feature, value) rows, without counting every distinct value.

    Quantiles come from histogram refinement. Values are listed only for features that have few.
    """
    usable = df_long.where(~is_missing(F.col("value"), fill_value)).select("feature", (F.col("value") + 0.0).alias("value"))
    facts = usable.groupBy("feature").agg(F.approx_count_distinct("value", 0.01).alias("about"), F.max("value").alias("vmax"))
    # One row per feature; counts this small are all but exact, and twice the limit leaves room.
    few = facts.where(F.col("about") <= 2 * nbins).select("feature")
    listed = usable.join(F.broadcast(few), "feature", "left_semi").groupBy("feature").agg(F.collect_set("value").alias("values"))
    quantiles = exact_quantiles(usable, ["feature"], nbins).groupBy("feature").agg(F.collect_set("value").alias("quantiles"))
    found = facts.join(quantiles, "feature").join(listed.where(F.size("values") <= nbins), "feature", "left")
    cuts = F.array_sort(F.filter(F.coalesce("values", "quantiles"), lambda v: v < F.col("vmax")))
    return _complete(df_long.sparkSession, features, found.select("feature", cuts.alias("cuts")))


def approx_equal_freq_cuts(
    df_long: DataFrame, features: list[str], nbins: int, fill_value: float, accuracy: int = 1000
) -> DataFrame:
    """Equal-frequency cuts from approximate quantiles, in one aggregation with no sort or window.

    ``df_long`` is (feature, value) over the fitting rows. Features with at most ``nbins`` distinct
    values get exact cuts from a small second aggregation restricted to those features.
    """
    usable = df_long.where(~is_missing(F.col("value"), fill_value))
    probs = [k / nbins for k in range(1, nbins)]
    sketch = usable.groupBy("feature").agg(
        F.percentile_approx("value", probs, accuracy).alias("q"),
        F.approx_count_distinct("value", 0.01).alias("approx_distinct"),
        F.max("value").alias("vmax"),
    )
    approx = sketch.select(
        "feature",
        "approx_distinct",
        F.array_sort(F.array_distinct(F.filter("q", lambda v: v < F.col("vmax")))).alias("cuts"),
    )
    # Few-valued features: exact distinct values (a handful per feature, checked below).
    few = approx.where(F.col("approx_distinct") <= 2 * nbins).select("feature")
    exact_vals = (
        usable.join(F.broadcast(few), "feature", "left_semi")
        .groupBy("feature", "value")
        .count()
        .groupBy("feature")
        .agg(F.array_sort(F.collect_list("value")).alias("vals"))
        .where(F.size("vals") <= F.lit(nbins) * 4)
    )
    merged = approx.join(F.broadcast(exact_vals), "feature", "left").select(
        "feature",
        F.when(
            F.col("vals").isNotNull() & (F.size("vals") <= nbins),
            F.slice("vals", 1, F.greatest(F.size("vals") - 1, F.lit(0))),
        )
        .otherwise(F.col("cuts"))
        .alias("cuts"),
    )
    return _complete(df_long.sparkSession, features, merged)


def _chi2_pair(a_pos: float, a_neg: float, b_pos: float, b_neg: float) -> float:
    tot = a_pos + a_neg + b_pos + b_neg
    if tot <= 0:
        return 0.0
    col_pos, col_neg = a_pos + b_pos, a_neg + b_neg
    s = 0.0
    for obs, row_tot, col_tot in (
        (a_pos, a_pos + a_neg, col_pos),
        (a_neg, a_pos + a_neg, col_neg),
        (b_pos, b_pos + b_neg, col_pos),
        (b_neg, b_pos + b_neg, col_neg),
    ):
        e = row_tot * col_tot / tot
        if e > 0:
            s += (obs - e) ** 2 / e
    return s


def chimerge(pos: list[float], neg: list[float], upper: list[float], cfg: ChiMergeConfig) -> list[float]:
    """Merge adjacent fine bins by chi-square; returns the cuts (upper bounds of all bins but the last).

    ``upper`` holds each fine bin's upper bound, the last one unbounded (any value). Merging repeats on
    the adjacent pair with the lowest statistic, leftmost on ties, while it is below the critical
    value or more than ``max_bins`` bins remain; then bins under ``min_share`` of the rows merge into
    the neighbour with the lower statistic (left on ties).
    """
    bins = [[float(p), float(q), u] for p, q, u in zip(pos, neg, upper)]
    while len(bins) > 1:
        chis = [_chi2_pair(bins[i][0], bins[i][1], bins[i + 1][0], bins[i + 1][1]) for i in range(len(bins) - 1)]
        i = int(np.argmin(chis))
        if not (chis[i] < cfg.critical_value or len(bins) > cfg.max_bins):
            break
        bins[i] = [bins[i][0] + bins[i + 1][0], bins[i][1] + bins[i + 1][1], bins[i + 1][2]]
        del bins[i + 1]
    total = sum(b[0] + b[1] for b in bins)
    while len(bins) > 1:
        small = [i for i, b in enumerate(bins) if b[0] + b[1] < cfg.min_share * total]
        if not small:
            break
        i = small[0]
        if i == 0:
            j = 1
        elif i == len(bins) - 1:
            j = i - 1
        else:
            left = _chi2_pair(bins[i - 1][0], bins[i - 1][1], bins[i][0], bins[i][1])
            right = _chi2_pair(bins[i][0], bins[i][1], bins[i + 1][0], bins[i + 1][1])
            j = i - 1 if left <= right else i + 1
        a, b = min(i, j), max(i, j)
        bins[a] = [bins[a][0] + bins[b][0], bins[a][1] + bins[b][1], bins[b][2]]
        del bins[b]
    return [b[2] for b in bins[:-1]]


def chimerge_cuts(
    vc: DataFrame, features: list[str], fill_value: float, cfg: ChiMergeConfig = ChiMergeConfig()
) -> DataFrame:
    """Supervised cuts: Spark counts classes in at most ``start_bins`` fine bins per feature, then a
    pandas function merges each feature's (at most ``start_bins``) rows."""
    fine = equal_freq_cuts(vc, features, cfg.start_bins, fill_value)
    usable = vc.where(~is_missing(F.col("value"), fill_value) & (F.col("n_lab") > 0))
    per_bin = (
        usable.join(F.broadcast(fine.select("feature", "cuts")), "feature")
        .withColumn("bin", bin_index(F.col("value"), F.col("cuts")))
        .groupBy("feature", "bin")
        .agg(F.sum("n_pos").alias("pos"), F.sum(F.col("n_lab") - F.col("n_pos")).alias("neg"))
        .join(F.broadcast(fine.select("feature", "cuts")), "feature")
        .select("feature", "bin", "pos", "neg", F.get("cuts", F.col("bin")).alias("upper"))
    )

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bin")
        cuts = chimerge(pdf["pos"].tolist(), pdf["neg"].tolist(), pdf["upper"].tolist(), cfg)
        return pd.DataFrame({"feature": [pdf["feature"].iloc[0]], "cuts": [cuts]})

    merged = per_bin.groupBy("feature").applyInPandas(merge, "feature string, cuts array<double>")
    return _complete(vc.sparkSession, features, merged)


def assign_bins(values: DataFrame, cuts: DataFrame, fill_value: float) -> DataFrame:
    """Add ``bin`` to (feature, value, ...) rows: -1 for missing or the sentinel, else cuts below value."""
    return (
        values.join(F.broadcast(cuts.select("feature", "cuts")), "feature")
        .withColumn(
            "bin",
            F.when(is_missing(F.col("value"), fill_value), F.lit(-1))
            .otherwise(bin_index(F.col("value"), F.col("cuts")))
            .cast("int"),
        )
        .drop("cuts")
    )


def apply_bins_rows(
    df: DataFrame, features: list[str], cuts: DataFrame, fill_value: float, id_col: str
) -> DataFrame:
    """One row per input row and feature: (id, feature, value, bin) with train's cuts unchanged."""
    long = to_long(df, features, None, keep=[id_col])
    return assign_bins(long, cuts, fill_value).select(id_col, "feature", "value", "bin")


def woe_table(vc: DataFrame, cuts: DataFrame, fill_value: float, by: str = "dataset") -> DataFrame:
    """WOE and IV per (dataset, feature, occupied bin) over labelled rows of a value-count table."""
    binned = assign_bins(vc, cuts, fill_value)
    counts = binned.groupBy(by, "feature", "bin").agg(F.sum("n_lab").alias("n"), F.sum("n_pos").alias("n_pos"))
    return woe_from_bins(counts, cuts, by)


def woe_from_bins(counts: DataFrame, cuts: DataFrame, by: str = "dataset") -> DataFrame:
    """WOE statistics from (by, feature, bin, n, n_pos) labelled-row counts and the cuts."""
    g = counts.where(F.col("n") > 0).withColumn("n_neg", F.col("n") - F.col("n_pos"))
    w = Window.partitionBy(by, "feature")
    g = g.withColumn("_B", F.sum("n_pos").over(w)).withColumn("_G", F.sum("n_neg").over(w))
    g = g.join(F.broadcast(cuts.select("feature", "cuts")), "feature")
    unbinned = F.col("bin") < 0
    lo = F.when(unbinned | (F.col("bin") == 0), F.lit(None)).otherwise(F.get("cuts", F.col("bin") - 1))
    hi = F.when(unbinned, F.lit(None)).otherwise(F.get("cuts", F.col("bin")))
    g = g.select(
        by,
        "feature",
        "bin",
        lo.cast("double").alias("lo"),
        hi.cast("double").alias("hi"),
        "n",
        "n_pos",
        "n_neg",
        ratio(F.col("n"), F.col("_B") + F.col("_G")).alias("share"),
        ratio(F.col("n_pos"), F.col("n")).alias("pos_rate"),
        woe(F.col("n_pos"), F.col("n_neg"), F.col("_B"), F.col("_G")).alias("woe"),
        bin_iv(F.col("n_pos"), F.col("n_neg"), F.col("_B"), F.col("_G")).alias("bin_iv"),
    )
    return g.withColumn("total_iv", F.sum("bin_iv").over(Window.partitionBy(by, "feature")))


def information_value(woe_rows: DataFrame) -> DataFrame:
    """(feature, iv, iv_text) from one dataset's WOE rows; iv_text shows three decimals."""
    return (
        woe_rows.groupBy("feature")
        .agg(F.sum("bin_iv").alias("iv"))
        .withColumn("iv_text", F.format_string("%.3f", F.col("iv")))
    )


def rank_binned_features(woe_rows: DataFrame, datasets: list[str], train: str = "train") -> DataFrame:
    """Features with bins in every dataset, ranked by train IV descending, then name."""
    present = (
        woe_rows.groupBy("feature")
        .agg(
            F.count_distinct("dataset").alias("_k"),
            F.max(F.when(F.col("dataset") == train, F.col("total_iv"))).alias("train_iv"),
        )
        .where((F.col("_k") == len(datasets)) & F.col("train_iv").isNotNull())
    )
    order = Window.orderBy(F.col("train_iv").desc(), F.col("feature"))
    # The window runs over one row per feature (schema-sized), never over data rows.
    return present.select("feature", "train_iv", F.row_number().over(order).cast("int").alias("rank"))


def bivar_table(woe_rows: DataFrame, ranks: DataFrame, other: str = "oot", train: str = "train") -> DataFrame:
    """Per feature and bin: each dataset's row share and positive rate beside its base rate."""
    base = woe_rows.groupBy("dataset", "feature").agg(
        F.sum("n").alias("_N"), F.sum("n_pos").alias("_B")
    )
    base_rate = base.groupBy("dataset").agg(F.first(ratio(F.col("_B"), F.col("_N"))).alias("base_rate"))
    rates = {r["dataset"]: r["base_rate"] for r in base_rate.collect()}
    wide = (
        woe_rows.groupBy("feature", "bin")
        .pivot("dataset", [train, other])
        .agg(F.first("share").alias("share"), F.first("pos_rate").alias("pos_rate"))
    )
    out = wide.join(ranks.select("feature", "rank"), "feature")
    return out.select(
        "feature",
        "bin",
        "rank",
        F.coalesce(F.col(f"{train}_share"), F.lit(0.0)).alias("train_share"),
        F.col(f"{train}_pos_rate").alias("train_pos_rate"),
        F.coalesce(F.col(f"{other}_share"), F.lit(0.0)).alias("oot_share"),
        F.col(f"{other}_pos_rate").alias("oot_pos_rate"),
        F.lit(rates.get(train)).cast("double").alias("train_base_rate"),
        F.lit(rates.get(other)).cast("double").alias("oot_base_rate"),
    )


def population_stability(vc: DataFrame, cuts: DataFrame, fill_value: float, base: str = "train", other: str = "oot") -> DataFrame:
    """Population stability index of each feature between two datasets on the base dataset's bins.

    Shares use all rows (labels are not needed): psi = sum over bins of (q - p) * ln(q / p), p and q
    the bin's share of the base and the other dataset, a bin empty in one of them counted as half a
    row there. Bins are the fitted cuts plus bin -1 for missing values and the sentinel.
    """
    binned = assign_bins(vc.where(F.col("dataset").isin(base, other)), cuts, fill_value)
    counts = binned.groupBy("feature", "bin").pivot("dataset", [base, other]).agg(F.sum("n"))
    counts = counts.select(
        "feature", "bin", F.coalesce(F.col(base), F.lit(0)).alias("_n_base"), F.coalesce(F.col(other), F.lit(0)).alias("_n_other")
    )
    w = Window.partitionBy("feature")
    counts = counts.withColumn("_tot_base", F.sum("_n_base").over(w)).withColumn("_tot_other", F.sum("_n_other").over(w))
    p = smoothed_share(F.col("_n_base"), F.col("_tot_base"))
    q = smoothed_share(F.col("_n_other"), F.col("_tot_other"))
    psi = counts.groupBy("feature").agg(F.sum((q - p) * F.ln(q / p)).alias("psi"), F.count(F.lit(1)).alias("n_bins"))
    return psi.select(
        "feature",
        "psi",
        F.col("n_bins").cast("int").alias("n_bins"),
        F.when(F.col("psi") < 0.1, "stable").when(F.col("psi") < 0.25, "watch").otherwise("shift").alias("stability"),
    )


def smoothed_share(count, total):
    """A bin's share of a dataset, with an empty bin counted as half a row."""
    return F.when(count == 0, F.lit(0.5)).otherwise(count.cast("double")) / total.cast("double")
