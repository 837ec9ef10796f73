"""Weight of evidence of category texts, whatever their case, outer white space or accent encoding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from featurescreen.functions.columns import col, label_ok
from featurescreen.functions.stats import bin_iv, woe


@F.pandas_udf(StringType())
def canonical(texts: pd.Series) -> pd.Series:
    """Composed Unicode form, trimmed, lower case; blank text is NULL."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).strip().lower() or None)


def category_woe(df: DataFrame, columns: list[str], target: str) -> DataFrame:
    """(feature, value, n, n_pos, woe, bin_iv, total_iv) over rows labelled 0 or 1; NULL and blank text share a group.

    Rows are counted by their raw text first, so Python sees each spelling once and a frequent value is one row.
    """
    texts = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), col(c).alias("raw")) for c in columns]))
    counts = F.count(F.lit(1)).alias("n"), F.count_if(F.col("_label") == 1).alias("n_pos")
    raw = df.where(label_ok(col(target))).select(col(target).alias("_label"), texts).groupBy("feature", "raw").agg(*counts)
    groups = raw.groupBy("feature", canonical("raw").alias("value")).agg(F.sum("n").alias("n"), F.sum("n_pos").alias("n_pos"))
    totals = groups.groupBy("feature").agg(F.sum("n_pos").alias("_B"), F.sum(F.col("n") - F.col("n_pos")).alias("_G"))
    # One row per text column.
    parts = F.col("n_pos"), F.col("n") - F.col("n_pos"), F.col("_B"), F.col("_G")
    scored = groups.join(F.broadcast(totals), "feature").withColumns({"woe": woe(*parts), "bin_iv": bin_iv(*parts)})
    iv = scored.groupBy("feature").agg(F.sum("bin_iv").alias("total_iv"))
    return scored.join(F.broadcast(iv), "feature").select("feature", "value", "n", "n_pos", "woe", "bin_iv", "total_iv")
