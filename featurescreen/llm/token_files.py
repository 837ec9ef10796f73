"""Token ids of a corpus in files of Simple-8b words, in the order of the documents' ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurescreen.llm import simple8b
from featurescreen.llm.batches import id_and_text, slices, with_columns
from featurescreen.llm.word_encoder import word_encoder


def binaries(data: np.ndarray, counts: np.ndarray) -> pa.Array:
    """``data`` cut into binary values of so many items each."""
    ends = np.concatenate([[0], np.cumsum(counts)]) * data.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data.tobytes())]).cast(pa.binary())


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the ids to a new folder ``path``.

    A row is a document: ``id``, the ``part`` of the folder that holds it, ``start`` (ids before it
    in its part), ``n_tokens``, its Simple-8b ``words``, and ``blocks`` (the words of each block
    of ids). Parts follow each other in id order, null ids first; rows of one id are ordered by text.
    ``tokenizer`` is a file of the tokenizers library that every worker can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, end = TaskContext.get().partitionId(), 0, np.uint32(end_id).astype("<u4").tobytes()
        for batch in slices(batches, 2 << 20):
            ids = [x + end for x in word_encoder(tokenizer).encode(batch.column(1).to_pylist())]
            n = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            words, sizes = simple8b.encode(np.frombuffer(b"".join(ids), "<u4"), n)
            per = -(-n // simple8b.BLOCK)
            first = np.cumsum(per) - per
            starts = start + np.cumsum(n) - n
            start += int(n.sum())
            yield with_columns(
                batch, part=np.full(len(n), part, np.int32), start=starts, n_tokens=n, words=binaries(words.astype("<u8"), np.add.reduceat(sizes, first)), blocks=binaries(sizes.astype("<u4"), per)
            )

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(run, f"id {kind}, part int, start long, n_tokens long, words binary, blocks binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Documents of a folder of token files: id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            n = batch.column(2).to_numpy()
            words, blocks = (np.frombuffer(b"".join(batch.column(k).to_pylist()), t) for k, t in ((1, "<u8"), (3, "<u4")))
            ids = simple8b.decode(words, blocks.astype(np.int64), n)
            yield with_columns(batch, start=batch.column(4), n_tokens=batch.column(2), ids=binaries(ids.astype("<u4"), n))

    files = spark.read.parquet(path)
    # A row for each part of the folder, so this table is as small as a list of its files.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    rows = files.join(F.broadcast(before), "part").select("id", "words", "n_tokens", "blocks", (F.col("start") + F.col("before")).alias("start"))
    kind = files.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col)
