"""Exact running totals and rank-based cuts that scale past one task per group.

A window partitioned only by feature or dataset sends each group to a single task, which stalls on
a table with billions of distinct values. Here every group is first cut into value-range buckets
from approximate quantiles of its (already aggregated) rows; bucket totals are small, so their
offsets come from a tiny window, and the exact running sum is then computed inside each
(group, bucket) partition. The result is exact; only the work split is approximate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurescreen.functions.stats import floor_div


def default_buckets(df: DataFrame) -> int:
    """Buckets per group: enough to use the cluster's shuffle parallelism, bounded for small tables."""
    try:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        parts = 200
    return max(4, min(256, parts))


def running_totals(
    counts: DataFrame,
    keys: list[str],
    order: str,
    sums: list[str],
    descending: bool = False,
    buckets: int | None = None,
    bucket: Column | None = None,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Add ``cum_<s>`` (inclusive) and ``before_<s>`` (strictly earlier rows) for every column in ``sums``.

    ``counts`` must hold one row per (keys, order[, tiebreak]) value, such as a value-count table, so
    equal values are a single row. Rows are ordered by ``order`` (descending if asked) within ``keys``.
    ``bucket`` may supply a ready, order-preserving bucket number (e.g. a hash prefix); otherwise
    buckets come from approximate quantiles of the numeric ``order`` column.
    """
    nb = buckets or default_buckets(counts)
    base = counts
    key_cols = list(keys)
    if not key_cols:
        base = base.withColumn("_all", F.lit(0))
        key_cols = ["_all"]
    o = F.col(order)
    base = base.withColumn("_o", -o if descending else o)
    if bucket is not None:
        base = base.withColumn("_b", bucket)
    elif nb <= 1:
        base = base.withColumn("_b", F.lit(0))
    else:
        probs = [i / nb for i in range(1, nb)]
        # Edges are nb-1 numbers per group; groups are features or datasets, so this stays tiny.
        edges = base.groupBy(*key_cols).agg(F.percentile_approx("_o", probs, 1000).alias("_edges"))
        base = (
            base.join(F.broadcast(edges), key_cols)
            .withColumn("_b", F.coalesce(F.size(F.filter("_edges", lambda e: e < F.col("_o"))), F.lit(0)))
            .drop("_edges")
        )
    totals = base.groupBy(*key_cols, "_b").agg(*[F.sum(s).alias(f"_t_{s}") for s in sums])
    prior = Window.partitionBy(*key_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *key_cols,
        "_b",
        *[F.coalesce(F.sum(f"_t_{s}").over(prior), F.lit(0)).alias(f"_off_{s}") for s in sums],
    )
    # offsets has (groups x buckets) rows, bounded by the bucket count, so broadcasting it is safe.
    joined = base.join(F.broadcast(offsets), key_cols + ["_b"])
    ordering = [F.col("_o")] + [
        (F.col(t).desc() if descending else F.col(t).asc()) for t in (tiebreak or [])
    ]
    within = Window.partitionBy(*key_cols, "_b").orderBy(*ordering).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = joined
    for s in sums:
        out = out.withColumn(f"cum_{s}", F.col(f"_off_{s}") + F.sum(s).over(within))
        out = out.withColumn(f"before_{s}", F.col(f"cum_{s}") - F.col(s))
    drop = ["_o", "_b"] + [f"_off_{s}" for s in sums] + (["_all"] if not keys else [])
    return out.drop(*drop)


def quantile_hits(before: Column, cum: Column, total: Column, parts: int) -> tuple[Column, Column]:
    """Range [k_lo, k_hi] of quantile indexes k in 1..parts-1 for which this row is the k-th cut.

    Cut k is the smallest value whose inclusive count reaches k * total / parts, so a row is cut k
    exactly when before * parts < k * total <= cum * parts. Integer division keeps it exact.
    """
    k_lo = floor_div(before * F.lit(parts), total) + 1
    k_hi = F.least(floor_div(cum * F.lit(parts), total), F.lit(parts - 1).cast("long"))
    return k_lo, k_hi
