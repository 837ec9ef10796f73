"""An append-only change log that makes updated aggregates exact across restarts.

Streaming aggregations run in ``update`` mode; each micro-batch appends its changed rows, tagged
with the batch id, to a Parquet folder. The current table is the newest row per key. A batch that
is replayed after a failure carries the same id and, from the same checkpointed state, the same
rows, so a replay can only add identical copies, which reading ignores. Nothing is overwritten or
deleted, and the state store in the checkpoint guarantees no row is counted twice. Every so many
batches a snapshot is written, so reading takes that and a few batches, however long a stream runs.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

BATCH = "_batch"
ATTEMPT = "_attempt"
EVERY = 50  # batches from one snapshot to the next


def _names(spark: SparkSession, folder: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete snapshot of a log with all batches since, or None before the first batch."""
    done = [name for name in _names(spark, f"{path}/folded") if "_SUCCESS" in _names(spark, f"{path}/folded/{name}")]
    newest = max(done, key=lambda name: int(name.split("-")[0]), default=None)
    first = int(newest.split("-")[0]) if newest else 0
    parts = [f"{path}/folded/{newest}"] if newest else []
    parts += [f"{path}/changes/{k}" for k in sorted(int(n) for n in _names(spark, f"{path}/changes")) if k >= first]
    return spark.read.parquet(*parts) if parts else None


def add_to_log(rows: DataFrame, path: str, batch_id: int, fold: Callable[[DataFrame], DataFrame], every: int = EVERY) -> None:
    """Append a batch; every so many batches, ``fold`` first turns all earlier ones into a snapshot.

    Earlier batches are final once a later one starts, so a snapshot never misses a replay. One that
    was cut short has no success marker and is ignored. Nothing is removed.
    """
    part = batch_id // every
    if part and batch_id % every == 0:
        log = read_log(rows.sparkSession, path)
        if log is not None:
            fold(log.where(F.col(BATCH) < batch_id)).write.parquet(f"{path}/folded/{part}-{uuid.uuid4().hex[:8]}")
    rows.write.mode("append").parquet(f"{path}/changes/{part}")


def newest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of each key, with the batch that it comes from."""
    values = [c for c in log.columns if c not in keys]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def change_log_writer(path: str, keys: list[str], every: int = EVERY):
    """A ``foreachBatch`` function appending each batch's changed rows with its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
        add_to_log(tagged, path, batch_id, lambda log: newest_rows(log, keys), every)

    return write


def latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The newest row per key of a change log (empty, with ``schema``, before the first batch)."""
    log = read_log(spark, path)
    if log is None:
        if schema is None:
            raise FileNotFoundError(f"no batch has been written to {path}")
        log = spark.createDataFrame([], schema + f", {BATCH} long")
    return newest_rows(log, keys).drop(BATCH)


def append_once(rows: DataFrame, path: str, batch_id: int, keys: list[str], trim: Callable[[DataFrame], DataFrame], every: int = EVERY) -> None:
    """Append a batch's own counts; if it is replayed after a failure, its newest attempt counts.

    A snapshot holds the sums of all other columns per key, less the rows that ``trim`` leaves out.
    """
    sums = [c for c in rows.columns if c not in keys]

    def fold(log: DataFrame) -> DataFrame:
        total = newest_attempts(log).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
        return trim(total).withColumns({BATCH: F.lit(-1).cast("long"), ATTEMPT: F.lit(0).cast("long")})

    add_to_log(rows.withColumns({BATCH: F.lit(batch_id).cast("long"), ATTEMPT: F.lit(time.time_ns())}), path, batch_id, fold, every)


def stored(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A table that may not have been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def newest_attempts(log: DataFrame) -> DataFrame:
    newest = log.groupBy(BATCH).agg(F.max(ATTEMPT).alias(ATTEMPT))
    return log.join(newest, [BATCH, ATTEMPT]).drop(BATCH, ATTEMPT)


def appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows added by `append_once`, each batch as its newest attempt left it; older ones may be summed."""
    log = read_log(spark, path)
    return spark.createDataFrame([], schema) if log is None else newest_attempts(log)
