"""One line per uploaded file: what its header and lines are worth, and which earlier file it repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurescreen.sources.upload_csv import clean_line, parse_lines


def upload_file_audit(lines: DataFrame) -> DataFrame:
    """(file_name, uploaded_at, header_ok, n_empty, n_accepted, n_quarantined, copy_of).

    Files are compared by sums of two 64-bit hashes of (line number, cleaned line), which don't depend on
    the order of rows; so a file of any length is one row after partial aggregation.
    """
    text, data = clean_line(F.col("line")), F.col("line_no") > 1
    prints = [
        F.sum(F.when(data, F.xxhash64(F.lit(seed), "line_no", text)).cast("decimal(38,0)")).alias(f"_print{seed}") for seed in (1, 2)
    ]
    files = lines.groupBy("file_name").agg(
        F.min("uploaded_at").alias("uploaded_at"), F.count_if(data & (text == "")).alias("n_empty"), F.count_if(data).alias("_n"), *prints
    )
    is_row = F.col("kind") == "row"
    parsed = parse_lines(lines).groupBy("file_name").agg(
        F.coalesce(F.bool_or("header_ok"), F.lit(False)).alias("header_ok"),
        F.count_if(is_row).alias("_rows"),
        F.count_if(is_row & F.col("reason").isNull()).alias("_good"),
    )
    key = ["_n", "_print1", "_print2"]
    first = files.where("_n > 0").groupBy(*key).agg(F.min(F.struct("uploaded_at", "file_name")).alias("_first"))
    accepted = F.when(F.col("header_ok"), F.col("_good")).otherwise(0).cast("long")
    original = F.col("_first.file_name")
    return (
        files.join(parsed, "file_name", "left").join(first, key, "left")
        .withColumns({"header_ok": F.coalesce("header_ok", F.lit(False)), "_rows": F.coalesce("_rows", F.lit(0)), "_good": F.coalesce("_good", F.lit(0))})
        .select(
            "file_name", "uploaded_at", "header_ok", "n_empty", accepted.alias("n_accepted"),
            (F.col("_rows") - accepted).alias("n_quarantined"), F.when(original != F.col("file_name"), original).alias("copy_of"),
        )
    )
