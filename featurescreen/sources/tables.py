"""Reading sample tables and stacking named datasets.

A screening run takes one table, or up to three named datasets that must include ``train``. Named
datasets are stacked into one DataFrame with a ``dataset`` column, each cut to train's numeric
columns, so every later aggregation handles all datasets in a single pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurescreen.functions.columns import as_double, col, is_numeric, numeric_columns
from featurescreen.sources.csv_file import read_csv

MAX_DATASETS = 3


class InputError(ValueError):
    """Raised when the inputs of a screening run break its contract."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The same table read as a stream of files, with the schema taken from the stored table."""
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A table stored as one file is streamed through a glob that matches it; a folder streams its parts.
    source = path if ("://" in path or os.path.isdir(path)) else path + "*"
    return reader.parquet(source)


def load_table(spark: SparkSession, source, fmt: str | None = None) -> DataFrame:
    """A DataFrame as given, or a file read by its format (CSV with a header and inferred types).

    Anything else is rejected, as is a path that does not exist.
    """
    if isinstance(source, DataFrame):
        return source
    if not isinstance(source, str):
        raise InputError("source must be a DataFrame or a path")
    path = source
    kind = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "csv")
    if "://" not in path and not os.path.exists(path):
        raise InputError(f"no such input: {path}")
    if kind == "csv":
        return read_csv(spark, path)
    return spark.read.format(kind).load(path)


def check_named(datasets: dict[str, DataFrame]) -> None:
    if "train" not in datasets:
        raise InputError("named datasets must include 'train'")
    if len(datasets) > MAX_DATASETS:
        raise InputError(f"at most {MAX_DATASETS} named datasets are allowed, got {len(datasets)}")


def train_numeric_columns(train: DataFrame, id_col: str | None) -> list[str]:
    """Train's numeric columns other than the id, label included."""
    return numeric_columns(train, exclude=[id_col])


def named_datasets(
    datasets: dict[str, DataFrame], id_col: str | None = None, fill_value: float | None = None
) -> DataFrame:
    """Stack named datasets cut to train's numeric columns, all as double, with a ``dataset`` column.

    Columns train lacks are dropped; a dataset missing one of train's numeric columns is rejected.
    Booleans become 1.0/0.0 and NaN becomes NULL; with ``fill_value`` missing values are filled
    (the label is never filled by this function's callers, who pass it separately).
    """
    check_named(datasets)
    cols = train_numeric_columns(datasets["train"], id_col)
    parts = []
    for name, df in datasets.items():
        missing = [c for c in cols if c not in df.columns or not is_numeric(df.schema[c].dataType)]
        if missing:
            raise InputError(f"dataset '{name}' lacks train's numeric columns: {missing}")
        out = [F.lit(name).alias("dataset")]
        if id_col:
            out.append(col(id_col).alias(id_col))
        for c in cols:
            v = as_double(df, c)
            if fill_value is not None:
                v = F.coalesce(v, F.lit(float(fill_value)))
            out.append(v.alias(c))
        parts.append(df.select(*out))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked
