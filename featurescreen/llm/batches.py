"""Arrow batches of (id, text) rows, cut to a bounded number of text bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurescreen.functions.columns import col


def utf8(name: str) -> Column:
    """A text column's UTF-8 bytes; null counts as empty."""
    return F.coalesce(col(name), F.lit("")).cast("binary")


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``id`` and ``text`` (UTF-8 bytes) alone."""
    return df.select(col(id_col).alias("id"), utf8(text_col).alias("text"))


def slices(batches: Iterable[pa.RecordBatch], limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose second column holds about ``limit`` bytes, or one longer text."""
    for batch in batches:
        if batch.num_rows:
            size = pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)
            part = np.cumsum(size, dtype=np.int64) // limit
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                yield batch.slice(a, b - a)


def with_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """The batch's first column as ``id`` beside new columns, one value a row."""
    return pa.RecordBatch.from_arrays([batch.column(0), *(v if isinstance(v, pa.Array) else pa.array(v) for v in columns.values())], ["id", *columns])
