"""Exact copies among whole texts, by naming blocks with integers until each text has one name."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurescreen.llm.batches import id_and_text, slices, with_columns
from featurescreen.llm.storage import Workspace

SIGNED = 1 << 63


def digests(rows: DataFrame, with_text: bool) -> DataFrame:
    """Length, checksum and SHA-256 of each text with A-Z in lower case, and that text if asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t.lower() for t in batch.column(1).to_pylist()]
            more = {"body": pa.array(texts, pa.binary())} if with_text else {}
            yield with_columns(
                batch,
                n_bytes=pa.array([len(t) for t in texts], pa.int64()),
                checksum=pa.array([xxhash.xxh3_64_intdigest(t) - SIGNED for t in texts], pa.int64()),
                text_sha256=pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                **more,
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_bytes long, checksum long, text_sha256 string" + ", body binary" * with_text)


def named(work: Workspace, rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``rows`` with an integer ``name`` for each distinct value of ``keys``, in their sort order."""
    names = rows.select(*keys).distinct().orderBy(*keys).withColumn("name", F.monotonically_increasing_id())
    names = work.save(names, name)
    same = [rows[k].eqNullSafe(names[k]) for k in keys]
    on = same[0]
    for s in same[1:]:
        on = on & s
    return rows.join(names, on).select(*[rows[c] for c in rows.columns if c not in keys], "name")


def text_names(work: Workspace, texts: DataFrame, block_bytes: int) -> DataFrame:
    """(row, level, name) for (row, body): two rows agree in level and name exactly if their bodies are equal.

    Distinct blocks are sorted and take integers as names; then pairs of neighbouring names take
    names, and so on until one is left of each text, after as many levels as its blocks need.
    """
    n = F.greatest(F.lit(1), F.ceil(F.length("body") / block_bytes)).cast("int")
    blocks = texts.select("row", F.posexplode(F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.substring("body", i * block_bytes + 1, F.lit(block_bytes)))).alias("place", "block"))
    names, done = work.save(named(work, blocks, ["block"], "blocks-0"), "names-0"), []
    for level in count(1):
        longer = names.where("place > 0").select("row").distinct()
        done.append(names.join(longer, "row", "left_anti").select("row", F.lit(level).alias("level"), "name"))
        if longer.isEmpty():
            break
        pairs = names.join(longer, "row", "left_semi").groupBy("row", F.floor(F.col("place") / 2).cast("int").alias("place"))
        pairs = pairs.agg(*(F.max(F.when(F.col("place") % 2 == k, F.col("name"))).alias(side) for k, side in enumerate(("left", "right"))))
        names = work.save(named(work, pairs, ["left", "right"], f"blocks-{level}"), f"names-{level}")
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 8192, work: Workspace | None = None) -> DataFrame:
    """Every row's id with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of its text.

    Texts are equal if they are identical after A-Z are lower-cased; null counts as empty. Of equal
    texts the largest id stays (if rows share it, each is marked as kept). Null ids lose to others.
    Texts that share neither length nor checksum with another can't be copies, so only the rest is
    moved; whether two of those are equal is settled by their blocks alone, never by a checksum.
    Intermediate tables go to ``work``, for callers that remove them after use.
    """
    work = work or Workspace(docs.sparkSession, "exact-copies")
    rows = id_and_text(docs, id_col, text_col)
    seen = work.save(digests(rows, with_text=False), "digests")
    keys = ["n_bytes", "checksum"]
    shared = work.save(seen.groupBy(*keys).count().where("count > 1").drop("count"), "shared")
    alone = seen.join(shared, keys, "left_anti").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    likely = digests(rows, with_text=True).join(shared, keys, "left_semi").select("id", "text_sha256", "body", F.monotonically_increasing_id().alias("row"))
    likely = work.save(likely, "likely")
    names = likely.select("row", "id", "text_sha256").join(text_names(work, likely.select("row", "body"), block_bytes), "row")
    names = work.save(names, "identities")
    # Written first, so that the join has shuffles of its own and Spark can split a large group of copies.
    groups = work.save(names.groupBy("level", "name").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
    copies = names.join(groups, ["level", "name"]).select("id", "keep_id", "group_size", "text_sha256")
    kept = F.col("id").eqNullSafe(F.col("keep_id"))
    return alone.union(copies).select(F.col("id").alias(id_col), "keep_id", "group_size", kept.alias("kept"), "text_sha256")
