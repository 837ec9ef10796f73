"""Column profiles: types, kinds, missing values, distinct values and numeric statistics.

Moments come from one wide aggregation over the raw rows (no unpivot); distinct counts and exact
quartiles come from the shared value-count table, ranked with the bucketed running totals, so no
column is ever sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurescreen.functions.columns import as_double, col, dtype_name, is_numeric
from featurescreen.functions.stats import ratio, share_rounded
from featurescreen.operators.ranks import quantile_hits, running_totals

PROFILE_COLUMNS = [
    "feature", "dtype", "kind", "n_rows", "n_missing", "missing_rate", "n_unique",
    "min", "q25", "median", "q75", "max", "mean", "stddev",
]


def column_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, dtype, is_numeric, position) from the schema; one small row per column."""
    rows = [
        (c, dtype_name(df.schema[c].dataType), is_numeric(df.schema[c].dataType), i + 1)
        for i, c in enumerate(columns)
    ]
    return df.sparkSession.createDataFrame(rows, "feature string, dtype string, is_numeric boolean, position int")


def stats_from_counts(vc: DataFrame, by: list[str] | None = None, weight: str = "n") -> DataFrame:
    """(by..., feature, n_rows, n_missing, n_unique, min, max, mean, stddev) from value counts.

    The value-count table is far smaller than the rows, so this replaces a wide aggregation over
    the raw table. The standard deviation takes two passes (mean first) to stay numerically stable.
    """
    keys = (by or []) + ["feature"]
    w = F.col(weight)
    totals = vc.groupBy(*keys).agg(
        F.sum(w).alias("n_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), w)), F.lit(0)).alias("n_missing")
    )
    present = vc.where(F.col("value").isNotNull() & (w > 0))
    first = present.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_unique"),
        F.sum(w).alias("_n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        (F.sum(w * F.col("value")) / F.sum(w)).alias("mean"),
    )
    # One row per (group, feature): bounded by the schema.
    spread = (
        present.join(F.broadcast(first.select(*keys, "mean")), keys)
        .groupBy(*keys)
        .agg(F.sum(w * (F.col("value") - F.col("mean")) ** 2).alias("_ss"))
    )
    out = totals.join(first, keys, "left").join(spread, keys, "left")
    return out.select(
        *keys,
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_missing").cast("long").alias("n_missing"),
        F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"),
        "min",
        "max",
        "mean",
        F.when(F.col("_n") >= 2, F.sqrt(F.col("_ss") / (F.col("_n") - 1))).alias("stddev"),
    )


def text_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, n_rows, n_missing, n_unique) for non-numeric columns, compared exactly as text."""
    if not columns:
        return df.sparkSession.createDataFrame([], "feature string, n_rows bigint, n_missing bigint, n_unique bigint")
    pairs = [x for c in columns for x in (F.lit(c), col(c).cast("string"))]
    long = df.select(F.stack(F.lit(len(columns)), *pairs).alias("feature", "value"))
    per_value = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("feature").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_missing"),
        F.count_if(F.col("value").isNotNull()).alias("n_unique"),
    )


def quartiles(vc: DataFrame, weight: str = "n", by: list[str] | None = None, parts: int = 4) -> DataFrame:
    """Exact quantiles of every feature from value counts: (by..., feature, k, value) for k in 1..parts-1.

    The k-th value is the smallest v with (count of values <= v) * parts >= k * n, -9999 counting as
    an ordinary number; NULL values are left out.
    """
    keys = (by or []) + ["feature"]
    usable = vc.where(F.col("value").isNotNull() & (F.col(weight) > 0)).select(*keys, "value", F.col(weight).alias("w"))
    totals = usable.groupBy(*keys).agg(F.sum("w").alias("_n"))
    ranked = running_totals(usable, keys, "value", ["w"]).join(F.broadcast(totals), keys)
    k_lo, k_hi = quantile_hits(F.col("before_w"), F.col("cum_w"), F.col("_n"), parts)
    hits = ranked.where(k_lo <= k_hi).select(*keys, "value", F.sequence(k_lo, k_hi).alias("_ks"))
    return hits.select(*keys, F.explode("_ks").alias("k"), "value").withColumn("k", F.col("k").cast("int"))


def kind_of(is_num, n_unique, continuous_min_unique: int = 10):
    return (
        F.when(~is_num, F.lit("text"))
        .when(n_unique > continuous_min_unique, F.lit("continuous"))
        .otherwise(F.lit("categorical"))
    )


def quartile_columns(vc: DataFrame) -> DataFrame:
    """(feature, q25, median, q75) from value counts."""
    wide = quartiles(vc).groupBy("feature").pivot("k", [1, 2, 3]).agg(F.first("value"))
    return wide.select("feature", F.col("1").alias("q25"), F.col("2").alias("median"), F.col("3").alias("q75"))


def column_profile(
    df: DataFrame,
    columns: list[str],
    vc: DataFrame,
    continuous_min_unique: int = 10,
    with_quartiles: bool = True,
) -> DataFrame:
    """One row per column: dtype, kind, missing values, distinct values, numeric statistics, quartiles.

    ``vc`` is the value-count table of the numeric columns over the same rows (all rows count).
    Without ``with_quartiles`` the quartile columns are NULL and no ranking pass runs.
    """
    types = column_types(df, columns)
    numeric = [c for c in columns if is_numeric(df.schema[c].dataType)]
    text = [c for c in columns if not is_numeric(df.schema[c].dataType)]
    moments = stats_from_counts(vc.where(F.col("feature").isin(numeric))) if numeric else None
    none = F.lit(None).cast("double")
    q = (
        quartile_columns(vc.where(F.col("feature").isin(numeric)))
        if with_quartiles
        else types.select("feature", none.alias("q25"), none.alias("median"), none.alias("q75"))
    )
    num = moments.join(q, "feature", "left") if moments is not None else None
    txt = text_counts(df, text)
    blank = [F.lit(None).cast("double").alias(c) for c in ("min", "q25", "median", "q75", "max", "mean", "stddev")]
    parts = []
    if num is not None:
        parts.append(
            num.select(
                "feature", "n_rows", "n_missing",
                F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"),
                "min", "q25", "median", "q75", "max", "mean", "stddev",
            )
        )
    if text:
        parts.append(txt.select("feature", "n_rows", "n_missing", "n_unique", *blank))
    stats = parts[0]
    for p in parts[1:]:
        stats = stats.unionByName(p)
    out = types.join(stats, "feature")
    return out.select(
        "feature",
        "dtype",
        kind_of(F.col("is_numeric"), F.col("n_unique"), continuous_min_unique).alias("kind"),
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_missing").cast("long").alias("n_missing"),
        ratio(F.col("n_missing"), F.col("n_rows")).alias("missing_rate"),
        "n_unique", "min", "q25", "median", "q75", "max", "mean", "stddev",
        "is_numeric", "position",
    )


def approx_column_profile(df: DataFrame, columns: list[str], accuracy: int = 1000) -> DataFrame:
    """Profile without exact ranks or exact distinct counts: exact counts, min, max and mean,
    HyperLogLog distinct counts and sketch quartiles.

    Columns are unpivoted first, so each statistic is one aggregate grouped by feature; a wide
    aggregation with one sketch per column would generate code in proportion to the column count.
    Nothing is sorted or shuffled per value.
    """
    numeric = [c for c in columns if is_numeric(df.schema[c].dataType)]
    text = [c for c in columns if not is_numeric(df.schema[c].dataType)]
    parts = []
    if numeric:
        pairs = [x for c in numeric for x in (F.lit(c), as_double(df, c))]
        long = df.select(F.stack(F.lit(len(numeric)), *pairs).alias("feature", "value"))
        v = F.col("value")
        agg = long.groupBy("feature").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(v.isNull()).alias("n_missing"),
            F.approx_count_distinct(v, 0.02).alias("n_unique"),
            F.min(v).alias("min"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"),
            F.max(v).alias("max"),
            F.avg(v).alias("mean"),
        )
        parts.append(
            agg.select(
                "feature", "n_rows", "n_missing", F.col("n_unique").cast("long").alias("n_unique"), "min",
                F.get("_q", 0).alias("q25"), F.get("_q", 1).alias("median"), F.get("_q", 2).alias("q75"), "max", "mean",
            )
        )
    if text:
        pairs = [x for c in text for x in (F.lit(c), col(c).cast("string"))]
        long = df.select(F.stack(F.lit(len(text)), *pairs).alias("feature", "value"))
        none = F.lit(None).cast("double")
        parts.append(
            long.groupBy("feature")
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col("value").isNull()).alias("n_missing"),
                F.approx_count_distinct("value", 0.02).cast("long").alias("n_unique"),
            )
            .select(
                "feature", "n_rows", "n_missing", "n_unique", none.alias("min"), none.alias("q25"),
                none.alias("median"), none.alias("q75"), none.alias("max"), none.alias("mean"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_facts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, is_numeric, position, missing_rate, low, high, n_unique) from one wide aggregation.

    Only a row for each task is shuffled. ``n_unique`` is 0 or 1 where that is certain from the least and
    greatest value, else NULL; text columns have neither.
    """
    aggs, facts = [F.count("*").alias("rows")], []
    for k, c in enumerate(columns):
        numeric = is_numeric(df.schema[c].dataType)
        v = as_double(df, c) if numeric else col(c)
        aggs.append(F.count(v).alias(f"n{k}"))
        low = high = F.lit(None).cast("double")
        if numeric:
            aggs += [F.min(v).alias(f"low{k}"), F.max(v).alias(f"high{k}")]
            low, high = F.col(f"low{k}"), F.col(f"high{k}")
        rate = F.try_divide((F.col("rows") - F.col(f"n{k}")).cast("double"), F.col("rows").cast("double"))
        unique = F.when(F.col(f"n{k}") == 0, 0).when(low == high, 1)
        facts.append(F.struct(F.lit(c).alias("feature"), F.lit(numeric).alias("is_numeric"), F.lit(k + 1).alias("position"), rate.alias("missing_rate"), low.alias("low"), high.alias("high"), unique.alias("n_unique")))
    return df.agg(*aggs).select(F.inline(F.array(*facts)))


def target_distribution(df: DataFrame, target: str) -> DataFrame:
    """Count and share (3 decimals, half away from zero) of each label value, NULL included."""
    counts = df.groupBy(col(target).alias("target")).agg(F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy()
    # One row per label value (a handful), so the global window is over a tiny table.
    return counts.select(
        F.col("target").cast("int").alias("target"),
        "n",
        share_rounded(F.col("n"), F.sum("n").over(total), 3).alias("share"),
    )


def profile_by_dataset(vc: DataFrame) -> DataFrame:
    """Per dataset and column: rows, missing values, distinct values, min, median, max and mean."""
    moments = stats_from_counts(vc, by=["dataset"])
    med = quartiles(vc, by=["dataset"], parts=2).select("dataset", "feature", F.col("value").alias("median"))
    out = moments.join(med, ["dataset", "feature"], "left")
    return out.select(
        "dataset",
        "feature",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_missing").cast("long").alias("n_missing"),
        ratio(F.col("n_missing"), F.col("n_rows")).alias("missing_rate"),
        F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"),
        "min",
        "median",
        "max",
        "mean",
    )
