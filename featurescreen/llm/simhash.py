"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurescreen.llm.batches import id_and_text, slices, with_columns
from featurescreen.llm.components import connected_components
from featurescreen.llm.storage import Workspace

SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of the word shingles, repeats included, of a text with A-Z in lower case.

    Fewer words than a shingle make one shingle; no word makes fingerprint zero. A bit is set if
    it is set in over half of the shingles' XXH64 values.
    """
    words = text.lower().split()
    if not words:
        return 0
    rows = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in rows], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 50_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, print) for every row; the fingerprint is a long with the same bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield with_columns(batch, print=prints.view(np.int64))

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def ball(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits, fewest bits first, as signed longs."""
    masks = [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(64), k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join any two different fingerprints at ``max_bits`` or fewer bits, perhaps by way of others.

    Each fingerprint emits every variant within half the distance, so close ones meet at a shared
    variant. All that meet there lie within reach of the smallest whose smaller half-ball holds
    the variant, so each is linked to that one: a variant has no more rows than a ball has masks,
    and no pairs among them are listed. For an odd distance the halves differ by one bit.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    masks = F.array(*[F.lit(m) for m in ball(far)])
    variants = prints.select("print", F.posexplode(masks).alias("place", "mask")).select("print", "place", F.col("print").bitwiseXOR(F.col("mask")).alias("variant"))
    hub = F.min(F.when(F.col("place") < len(ball(near)), F.col("print"))).over(Window.partitionBy("variant"))
    met = variants.select("print", hub.alias("hub")).where("hub != print").distinct()
    return met.where(F.bit_count(F.col("print").bitwiseXOR(F.col("hub"))) <= max_bits).select(F.col("print").alias("a"), F.col("hub").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2, work: Workspace | None = None) -> DataFrame:
    """Every row's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; the component is
    named after the smallest id that can be reached, the row's own included. Equal texts share a
    fingerprint and so a component. Texts without words have fingerprint zero and are linked like
    any other. A null id counts only if its component has no other. An empty table gives no rows.
    Intermediate tables go to ``work``, for callers that remove them after use.
    """
    work = work or Workspace(docs.sparkSession, "simhash")
    rows = work.save(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    own = rows.groupBy("print").agg(F.min("id").alias("least"))
    linked = connected_components(close_prints(own, max_bits), work)
    named = own.join(linked, own["print"] == linked["node"], "left").select("print", "least", F.coalesce("component", "print").alias("component"))
    named = work.save(named, "classes")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = named.join(least, "component").select("print", "component_id")
    return rows.join(classes, "print").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
