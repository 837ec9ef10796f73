"""Label rates per partner segment and dataset.

Applications are pre-aggregated per (dataset, partner_id) before they meet the partner table, so
a partner holding a large share of the rows costs one row per map task and the join runs on a
table sized by the number of partners, not by the applications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurescreen.functions.columns import label_ok
from featurescreen.functions.stats import ratio


def partner_segment_summary(apps: DataFrame, partners: DataFrame, target: str = "target") -> DataFrame:
    """(dataset, segment, n_rows, n_labelled, n_pos, bad_rate, lift, row_share).

    ``apps`` has columns dataset, partner_id and the label. The segment is the partner type,
    'direct' for a NULL partner id and 'unknown' for an id without a partner row.
    """
    t = F.col(target)
    per_partner = apps.groupBy("dataset", "partner_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(label_ok(t)).alias("n_labelled"),
        F.count_if(t == 1).alias("n_pos"),
    )
    # One row per partner even if the dimension repeats a key, so no application is counted twice.
    dim = partners.groupBy("partner_id").agg(F.min("partner_type").alias("_type")).withColumn("_known", F.lit(True))
    j = per_partner.join(dim, "partner_id", "left")
    segment = (
        F.when(F.col("partner_id").isNull(), F.lit("direct"))
        .when(F.col("_known").isNull(), F.lit("unknown"))
        .otherwise(F.col("_type"))
    )
    seg = j.groupBy("dataset", segment.alias("segment")).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_labelled").alias("n_labelled"), F.sum("n_pos").alias("n_pos")
    )
    # Windows below run over segments (a handful per dataset).
    w = Window.partitionBy("dataset")
    rate = ratio(F.col("n_pos"), F.col("n_labelled"))
    overall = ratio(F.sum("n_pos").over(w), F.sum("n_labelled").over(w))
    return seg.select(
        "dataset",
        "segment",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_labelled").cast("long").alias("n_labelled"),
        F.col("n_pos").cast("long").alias("n_pos"),
        rate.alias("bad_rate"),
        F.try_divide(rate, overall).alias("lift"),
        ratio(F.col("n_rows"), F.sum("n_rows").over(w)).alias("row_share"),
    )
