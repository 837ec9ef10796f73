"""Feature selection with a recorded reason for every drop.

Structural drops (text, constant, mostly missing) come first, then the IV floor, then greedy
correlation pruning, then an optional IV ceiling. Pruning is sequential by nature: it visits
features by IV and keeps one unless it is too correlated with a feature already kept, so in a chain
a~b~c, c survives once b is gone. Spark computes the IVs and correlations over the rows; the greedy
pass reads only the per-feature IVs and the pairs above the threshold, both sized by the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRUNE_SCHEMA = "feature string, iv double, visit_order int, kept boolean, dropped_by string"
STATUS_SCHEMA = "feature string, iv double, status string"


def candidate_features(profile: DataFrame, exclude: list[str], empty_threshold: float) -> DataFrame:
    """Numeric columns that are neither constant nor mostly missing, numbered by name (byte order)."""
    from pyspark.sql import Window

    keep = profile.where(
        F.col("is_numeric")
        & ~F.col("feature").isin(exclude)
        & ~F.col("n_unique").eqNullSafe(1)
        & (F.col("missing_rate") < F.lit(empty_threshold))
    )
    # One row per column: the window orders a schema-sized table.
    return keep.select("feature", F.row_number().over(Window.orderBy("feature")).cast("int").alias("position"))


def greedy_prune(
    ivs: list[tuple[str, float]], strong_pairs: list[tuple[str, str, float]], threshold: float
) -> list[tuple[str, float, int, bool, str | None]]:
    """Visit by (iv desc, name); keep unless |corr| > threshold with a kept feature (NULL never drops)."""
    partners: dict[str, dict[str, float]] = {}
    for a, b, r in strong_pairs:
        if r is None or abs(r) <= threshold:
            continue
        partners.setdefault(a, {})[b] = r
        partners.setdefault(b, {})[a] = r
    order = sorted(ivs, key=lambda t: (-t[1], t[0].encode("utf-8")))
    kept: list[str] = []
    out = []
    for pos, (name, iv) in enumerate(order, start=1):
        mine = partners.get(name, {})
        by = next((k for k in kept if k in mine), None)
        if by is None:
            kept.append(name)
        out.append((name, float(iv), pos, by is None, by))
    return out


def correlation_prune(
    spark: SparkSession, ivs: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    """(feature, iv, visit_order, kept, dropped_by) for the features of ``ivs`` (feature, iv)."""
    iv_rows = [(r["feature"], r["iv"]) for r in ivs.select("feature", "iv").collect()]
    names = [n for n, _ in iv_rows]
    strong = (
        pairs.where(
            F.col("feature_1").isin(names)
            & F.col("feature_2").isin(names)
            & (F.abs("corr") > F.lit(threshold))
        )
        .select("feature_1", "feature_2", "corr")
        .collect()
    )
    rows = greedy_prune(iv_rows, [(r[0], r[1], r[2]) for r in strong], threshold)
    return spark.createDataFrame(rows, PRUNE_SCHEMA)


def statuses(
    spark: SparkSession,
    candidates: list[str],
    iv: dict[str, float],
    pairs: DataFrame,
    iv_threshold: float,
    corr_threshold: float,
    empty_on_train: set[str] | None = None,
) -> DataFrame:
    """Status per candidate: 'empty' (custom method only), 'iv', 'corr' or 'kept'."""
    status: dict[str, str] = {}
    for f in candidates:
        if empty_on_train is not None and f in empty_on_train:
            status[f] = "empty"
        elif iv.get(f) is None or iv[f] < iv_threshold:
            status[f] = "iv"
    remaining = [f for f in candidates if f not in status]
    strong = []
    if remaining:
        strong = (
            pairs.where(
                F.col("feature_1").isin(remaining)
                & F.col("feature_2").isin(remaining)
                & (F.abs("corr") > F.lit(corr_threshold))
            )
            .select("feature_1", "feature_2", "corr")
            .collect()
        )
    pruned = greedy_prune([(f, iv[f]) for f in remaining], [(r[0], r[1], r[2]) for r in strong], corr_threshold)
    for name, _, _, kept, _ in pruned:
        status[name] = "kept" if kept else "corr"
    rows = [(f, iv.get(f), status[f]) for f in candidates]
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def iv_ceiling(selected: DataFrame, iv_upper: float | None) -> DataFrame:
    """Status 'iv_high' for kept features with iv >= iv_upper (any number accepted), else 'kept'."""
    kept = selected.where(F.col("status") == "kept")
    if iv_upper is None:
        return kept.select("feature", "iv", F.lit("kept").alias("status"))
    return kept.select(
        "feature", "iv", F.when(F.col("iv") >= F.lit(float(iv_upper)), "iv_high").otherwise("kept").alias("status")
    )


def ledger(
    profile: DataFrame,
    iv: DataFrame,
    status: DataFrame,
    ceiling: DataFrame | None,
    exclude: list[str],
    empty_threshold: float,
    status_reasons: tuple[tuple[str, str], ...] = (("iv", "iv_low"), ("corr", "correlation"), ("empty", "missing_on_train")),
) -> DataFrame:
    """(feature, dtype, kind, iv, outcome): 'kept' or the first applying drop reason per column."""
    p = profile.where(~F.col("feature").isin(exclude))
    j = p.join(iv.select("feature", "iv"), "feature", "left").join(
        status.select("feature", F.col("status")), "feature", "left"
    )
    if ceiling is not None:
        j = j.join(ceiling.select("feature", F.col("status").alias("ceil")), "feature", "left")
    else:
        j = j.withColumn("ceil", F.lit(None).cast("string"))
    reason = (
        F.when(~F.col("is_numeric"), "non_numeric")
        .when(F.col("n_unique") == 1, "constant")
        .when(F.col("missing_rate") >= F.lit(empty_threshold), "missing")
        .when(F.col("ceil") == "iv_high", "iv_high")
    )
    for st, name in status_reasons:
        reason = reason.when(F.col("status") == st, name)
    reason = reason.otherwise("kept")
    return j.select(
        "feature", "dtype", "kind", F.when(F.col("is_numeric"), F.col("iv")).alias("iv"), reason.alias("outcome"),
        "position",
    )
