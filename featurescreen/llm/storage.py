"""Intermediate tables of one run in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from featurescreen.sources.sinks import shared_root


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` for the tables of one run.

    A table written here cuts the lineage: a lost executor costs only the tasks that read it.
    Results read from the folder lazily, so it stays until the cluster clears its checkpoints;
    `discard` frees tables that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_root(spark)}/llm/{job}-{uuid.uuid4().hex[:12]}"
        self.written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the written table."""
        df.write.parquet(self.path(name))
        self.written.add(name)
        self.free_shuffles()
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def free_shuffles(self) -> None:
        """Have the shuffle files of finished queries deleted.

        Spark deletes them once the driver has collected a query's plan as garbage, which else may
        take longer than the run; they can exceed the input several times.
        """
        self.spark._jvm.System.gc()

    def discard(self, name: str) -> None:
        """Remove a table that this workspace has written."""
        if name in self.written:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.written.discard(name)

    def discard_all(self) -> None:
        """Remove every table that this workspace has written, once nothing reads them any more."""
        for name in sorted(self.written):
            self.discard(name)
