"""Writing screening results: run folders, the selected-columns CSV and the report tables.

Every run writes into a fresh folder named by time and a random suffix under a root the caller
chooses (jobs use the session's ``spark.checkpoint.dir``, a folder every executor can reach). Runs
are never removed or rewritten in place: a newer run supersedes an older one, and readers pick the
newest index. That keeps reruns safe after a failure and never deletes anything the run did not
write itself.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurescreen.config import SECTIONS
from featurescreen.functions.columns import col, is_floating
from featurescreen.sources.tables import InputError

INDEX_SCHEMA = "position int, section string, table_name string, n_rows bigint"


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for job outputs: ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise InputError("set spark.checkpoint.dir to a folder shared by the cluster for job outputs")
        # A single-machine session without the setting gets a fresh scratch folder of its own.
        root = tempfile.mkdtemp(prefix="featurescreen-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(root: str, job: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root}/featurescreen/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def stream_dir(root: str, job: str, source: str, *settings: object) -> str:
    """The lasting folder of a stream job, where its next call goes on: one per source and settings."""
    return f"{root}/featurescreen/{job}/{hashlib.sha256(repr((source, *settings)).encode()).hexdigest()[:16]}"


def csv_path(name: str) -> str:
    """The export folder name, with ``.csv`` added when absent."""
    return name if name.endswith(".csv") else name + ".csv"


def export_selected_csv(df: DataFrame, path: str, id_col: str | None, features: list[str], target: str) -> DataFrame:
    """Write id, features and label as a UTF-8 CSV folder with a header; missing values stay empty.

    Returns (column_name, position, n_values) computed from the file as read back.
    """
    out_path = csv_path(path)
    cols = ([id_col] if id_col else []) + list(features) + [target]
    exprs = []
    for c in cols:
        v = col(c)
        if is_floating(df.schema[c].dataType):
            v = F.nanvl(v, F.lit(None).cast("double"))
        exprs.append(v.alias(c))
    df.select(*exprs).write.option("header", True).option("encoding", "UTF-8").csv(out_path)
    back = df.sparkSession.read.option("header", True).option("encoding", "UTF-8").csv(out_path)
    if back.columns != cols:
        raise RuntimeError(f"written header {back.columns} differs from {cols}")
    counts = back.agg(*[F.count(col(c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(i + 1).cast("int").alias("position"),
                        F.col(f"_n{i}").cast("long").alias("n_values"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    )


def write_report_tables(tables: list[tuple[str, str, DataFrame]], out_dir: str) -> DataFrame:
    """Save (section, name, table) triples as Parquet in section order and an index of them.

    Returns the index as read back: (position, section, table_name, n_rows).
    """
    if not tables:
        raise InputError("no report tables to write")
    order = {s: i for i, s in enumerate(SECTIONS)}
    ordered = sorted(enumerate(tables), key=lambda it: (order.get(it[1][0], len(order)), it[0]))
    spark = tables[0][2].sparkSession
    names = [name for _, (_, name, _) in ordered]
    if len(set(names)) != len(names):
        raise InputError("report table names must be unique")
    rows = []
    for pos, (_, (section, name, df)) in enumerate(ordered, start=1):
        path = f"{out_dir}/{name}"
        df.write.parquet(path)
        n = spark.read.parquet(path).count()
        rows.append((pos, section, name, n))
    spark.createDataFrame(rows, INDEX_SCHEMA).coalesce(1).write.parquet(f"{out_dir}/_index")
    return spark.read.parquet(f"{out_dir}/_index")
