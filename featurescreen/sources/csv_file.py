"""Reading CSV files whose quoted fields may hold line breaks, with many tasks for one file.

Spark can cut a text file into parts anywhere between lines, but a line break may lie inside quotes.
A part starts inside quotes if the parts before it hold an odd number of them. So quotes are counted
for each part first, a running sum gives every part its start, and all parts are then read at once.
Only a record that reaches across parts is put together from its pieces afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FIELDS = ["file", "block", "place", "pieces", "text"]
RECORD = "file string, block long, place long, pieces int, text string"
NUMBER = r"^[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*$"
WHOLE = r"^[\s\v]*[+-]?\d{1,18}[\s\v]*$"
OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1", "mode": "PERMISSIVE"}


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their file and the first byte of the part of it that a task reads."""
    meta = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
    return spark.read.option("lineSep", "\n").text(path).select(*meta, F.col("value").alias("line"))


def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each part in order: (file, block, place, pieces, text).

    ``place`` is -1 for what precedes the part's first record, the end of one begun before it.
    ``pieces`` is 1 for the part's last record if it is still open at the end, else 0.
    """
    part, odd, place, held = None, False, -1, []

    def out(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], FIELDS)

    for batch in batches:
        quotes = pc.count_substring(batch.column(2), '"').to_numpy() % 2
        if batch.num_rows and not quotes.any() and all(len(batch.column(k).unique()) == 1 for k in (0, 1)):
            now = (batch.column(0)[0].as_py(), batch.column(1)[0].as_py())
            if not (odd if now == part else batch.column(3)[0].as_py()):
                # Every line of this batch is a record of its own.
                if held:
                    yield out([(*part, place, int(odd), "\n".join(held))])
                first = place + 1 if now == part else 0
                part, odd, place, held = now, False, first + batch.num_rows - 1, []
                places = pa.array(np.arange(first, place + 1))
                pieces = pa.array(np.zeros(batch.num_rows, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), places, pieces, batch.column(2)], FIELDS)
                continue
        files, blocks, lines, starts = (batch.column(k).to_pylist() for k in (0, 1, 2, 3))
        rows = []
        for file, block, line, start, n in zip(files, blocks, lines, starts, quotes.tolist()):
            if (file, block) != part:
                if held:
                    rows.append((*part, place, int(odd), "\n".join(held)))
                part, odd, place, held = (file, block), start, -1, []
            if not odd:
                if held:
                    rows.append((*part, place, 0, "\n".join(held)))
                place, held = place + 1, []
            held.append(line)
            odd ^= bool(n)
        if rows:
            yield out(rows)
    if held:
        yield out([(*part, place, int(odd), "\n".join(held))])


def part_starts(lines: DataFrame) -> DataFrame:
    """(file, block, inside) for each part of a file that a task reads: whether it starts inside quotes."""
    counts = lines.groupBy("file", "block").agg(F.sum(F.length("line") - F.length(F.replace("line", F.lit('"')))).alias("quotes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("file", "block", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    # As small as the list of tasks, and read by every pass over the lines.
    return lines.sparkSession.createDataFrame(starts.collect(), starts.schema)


def csv_records(spark: SparkSession, path: str, starts: DataFrame | None = None) -> DataFrame:
    """Every record of a CSV file or a folder of them: file, block and place (its order there), and text."""
    lines = text_lines(spark, path)
    starts = part_starts(lines) if starts is None else starts
    records = lines.join(F.broadcast(starts), ["file", "block"]).select("file", "block", "line", "inside").mapInArrow(join_lines, RECORD)
    if starts.where("inside").isEmpty():
        # No record reaches across parts.
        return records.select("file", "block", "place", "text")
    whole = records.where("place >= 0 and pieces = 0").select("file", "block", "place", "text")
    # Pieces of a record that is open at the end of a part: at most two for each part.
    pieces = records.where("place < 0 or pieces = 1")
    order = Window.partitionBy("file").orderBy("block", "place")
    pieces = pieces.withColumn("record", F.sum(F.when(F.col("place") >= 0, 1).otherwise(0)).over(order))
    joined = pieces.groupBy("file", "record").agg(F.min(F.struct("block", "place")).alias("first"), F.array_sort(F.collect_list(F.struct("block", "place", "text"))).alias("parts"))
    joined = joined.select("file", "first.block", "first.place", F.array_join(F.col("parts.text"), "\n").alias("text"))
    return whole.union(joined)


def value_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(k, kind) for each kind found among the k-th fields: 1 whole, 2 other number, 4 true or false, 8 text."""
    found = set()
    for batch in batches:
        fields = batch.column(0)
        sizes = pc.list_value_length(fields).to_numpy()
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        texts = pc.fill_null(fields.flatten(), "")
        trimmed = pc.utf8_trim(texts, " ")
        tests = [pc.match_substring_regex(texts, WHOLE), pc.match_substring_regex(texts, NUMBER), pc.is_in(pc.ascii_lower(trimmed), pa.array(["true", "false"], trimmed.type))]
        kind = np.select([pc.equal(trimmed, "").to_numpy(False), *(t.to_numpy(False) for t in tests)], [0, 1, 2, 4], 8)
        found.update(np.unique(place * 16 + kind).tolist())
    pairs = [divmod(x, 16) for x in sorted(found) if x % 16]
    yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int32()) for i in (0, 1)], ["k", "kind"])


def column_types(fields: DataFrame, names: list[str]) -> dict[str, str]:
    """Type of each text column by all its values: bigint, double, boolean, else string.

    ``fields`` has an array of a row's texts. Empty values don't count; a column without any other is double.
    """
    found = dict(fields.mapInArrow(value_kinds, "k int, kind int").groupBy("k").agg(F.bit_or("kind")).collect())
    types = {0: "double", 1: "bigint", 2: "double", 3: "double", 4: "boolean"}
    return {name: types.get(found.get(k, 0), "string") for k, name in enumerate(names)}


def split_fields(text: Column, n: int) -> Column:
    """The first ``n`` fields of a record. Only one with quotes or carriage returns needs a CSV parser."""
    parsed = F.from_csv(text, ", ".join(f"c{k} string" for k in range(n)), OPTIONS)
    # Within the lambda, all fields come from one run of the parser.
    by_parser = F.transform(F.array(parsed), lambda r: F.array(*(r[f"c{k}"] for k in range(n))))[0]
    return F.when(text.rlike('["\\r]'), by_parser).otherwise(F.slice(F.split(text, ","), 1, n))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header, or a folder of such files, with types that hold for all its values.

    Fields may be quoted and then hold commas, doubled quotes and line breaks. Empty fields are NULL.
    Carriage returns before a line's end, blank lines and a byte-order mark are ignored. Missing
    fields at the end of a record are NULL, surplus ones are dropped.
    """
    lines = text_lines(spark, path)
    starts = part_starts(lines)
    records = csv_records(spark, path, starts).withColumn("text", F.regexp_replace("text", r"\r$", ""))
    begin = starts.where("block = 0").agg(F.min("file")).first()[0]
    if begin is None:
        raise ValueError(f"no header in {path}")
    first_file = F.col("file") == begin
    header = lines.where(first_file & (F.col("block") == 0)).first().line
    if header.count('"') % 2:
        # A line break in a column's name.
        header = records.where(first_file & F.expr("block = 0 and place = 0")).first().text
    header = header.removesuffix("\r").removeprefix("\ufeff")
    n = len(header.split(","))
    names = [x for x in spark.range(1).select(F.explode(split_fields(F.lit(header), n))).toPandas()["col"] if x]
    rows = records.where("not (block = 0 and place = 0) and text != ''").select(split_fields(F.col("text"), len(names)).alias("fields"))
    types = column_types(rows, names)

    def value(k: int, kind: str) -> Column:
        v = F.get("fields", F.lit(k))
        return F.when(v != "", v) if kind == "string" else F.when(F.trim(v) != "", F.trim(v)).cast(kind)

    return rows.select(*(value(k, types[name]).alias(name) for k, name in enumerate(names)))
