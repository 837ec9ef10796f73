"""Ingesting uploaded CSV lines as they arrive.

Each line is parsed on its own as it streams in (see ``featurescreen.sources.upload_csv``), and
the parsed lines are appended to a Parquet table by Spark's file sink, whose commit log makes every
micro-batch land exactly once, also after a restart from the checkpoint. The table is split by
status: parsed data rows, rejected data rows (with a reason) and header lines. Lines of one file
may arrive in any order and in different batches, so the accepted rows are those parsed rows whose
file's header has arrived and is valid; they are read from the table, not held in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurescreen.sources.upload_csv import ParsedUpload, parse_lines, resolve
from featurescreen.streaming.sinks import stored


def start_upload_ingest(lines: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True):
    parsed = parse_lines(lines)
    status = (
        F.when(F.col("kind") == "header", "header").when(F.col("reason").isNull(), "parsed").otherwise("rejected")
    )
    writer = (
        parsed.withColumn("status", status)
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint)
        .partitionBy("status")
        .queryName("upload_ingest")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested(spark: SparkSession, table_dir: str) -> ParsedUpload:
    """Accepted rows and quarantined lines from everything ingested so far."""
    return resolve(spark.read.parquet(table_dir).drop("status"))


def publish(spark: SparkSession, table_dir: str, out_dir: str) -> DataFrame:
    """Append what is new to the tables ``accepted`` and ``quarantined`` of ``out_dir``; returns the accepted rows.

    A line waits until its file's header has arrived. Lines already in a table aren't added again, so a
    publication that was cut short is completed by the next one.
    """
    key = ["file_name", "line_no"]
    found = ingested(spark, table_dir)
    for name, rows in (("accepted", found.accepted), ("quarantined", found.quarantined.where("reason != 'no_header'"))):
        path = f"{out_dir}/{name}"
        known = stored(spark, path, rows.schema).select(*key).distinct()
        rows.join(known, key, "left_anti").select(*rows.columns).write.mode("append").parquet(path)
    return spark.read.parquet(f"{out_dir}/accepted")
