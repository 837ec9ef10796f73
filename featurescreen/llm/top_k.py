"""Exact nearest vectors by inner product: sorted lists read in step, with bounds for what is unread."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurescreen.functions.columns import col
from featurescreen.llm.storage import Workspace

BLOCK = 4096  # candidates whose lists are sorted together
QUERIES = 256  # queries answered together; with BLOCK, this bounds the memory of a task
FEW = 16  # candidates a query may keep for each wanted one when reading stops


def sorted_lists(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's place in the sorted list of every dimension, and the lists."""
    order = np.argsort(rows, axis=0, kind="stable")
    rank = np.empty(rows.shape, dtype=np.int32)
    np.put_along_axis(rank, order, np.arange(len(rows), dtype=np.int32)[:, None], axis=0)
    return rank, np.take_along_axis(rows, order, axis=0)


def block_top(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int,
    lists: tuple[np.ndarray, np.ndarray] | None = None, reached: np.ndarray | None = None,
) -> tuple[np.ndarray, ...]:
    """Query, candidate and score of each query's k best candidates in a block, ties to smaller ids.

    Each dimension is a list of the candidates sorted by their value there, read from the end that
    a query's sign prefers. Read entries count in full. What is unread lies between the list's far
    end and the last value read, which bounds every score from below and above. Candidates whose
    upper bound is under the k-th lower bound are out, whatever else the lists hold. Each step reads
    half of what is unread, until few candidates are left; only their scores are worked out in full.

    ``lists`` are the block's `sorted_lists`, if known. ``reached`` holds the k-th best score that
    each query has in other blocks, or -inf: candidates below it are left out.
    """
    n, d = rows.shape
    rank, sorted_rows = lists or sorted_lists(rows)
    floor = np.full(len(queries), -np.inf) if reached is None else reached
    open_ended = n > k and bool(np.isneginf(floor).any())
    # Doubles are exact up to a limit; beyond it, the margin covers what the sums may be off.
    real, plus, minus = rows.astype(float), np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
    margin = 1.0 + 1e-12 * d * float(np.abs(real).max(initial=0)) * float(np.abs(plus - minus).max(initial=0)) * d
    alive = query_ids[:, None] != ids[None, :]
    unread = n // 2
    while unread:
        depth = n - unread
        high, low = rank >= n - depth, rank < depth
        if open_ended:
            most, least = sorted_rows[-1].astype(float), sorted_rows[0].astype(float)
            lower = plus @ np.where(high, real, least).T + minus @ np.where(low, real, most).T
            lower[~alive] = -np.inf
            lower.partition(n - k, axis=1)
            floor = np.maximum(floor, lower[:, n - k])
            del lower
        top, bottom = sorted_rows[n - depth].astype(float), sorted_rows[depth - 1].astype(float)
        upper = plus @ np.where(high, real, top).T + minus @ np.where(low, real, bottom).T
        alive &= upper + margin >= floor[:, None]
        unread = unread // 2 if alive.sum() > FEW * k * len(queries) else 0
    q, c = np.nonzero(alive)
    score = np.empty(len(q), dtype=np.int64)
    for a in range(0, len(q), 100_000):
        part = slice(a, a + 100_000)
        score[part] = np.einsum("ij,ij->i", queries[q[part]], rows[c[part]])
    if reached is not None:
        enough = score >= reached[q]
        q, c, score = q[enough], c[enough], score[enough]
    best = np.lexsort((ids[c], -score, q))
    q, c, score = q[best], c[best], score[best]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    kept = place < k
    return query_ids[q[kept]], ids[c[kept]], score[kept]


class Search:
    """Meets blocks of queries with blocks of candidates, and remembers the k best scores of each query.

    Consecutive pairs with the same candidates share their sorted lists.
    """

    def __init__(self, k: int):
        self.k = k
        self.ids = self.rows = b""
        self.lists: tuple[np.ndarray, np.ndarray] | None = None
        self.best: dict[bytes, np.ndarray] = {}

    def meet(self, width: int, query_ids: bytes, query_rows: bytes, row_ids: bytes, row_rows: bytes) -> tuple[np.ndarray, ...]:
        asking, queries, ids, rows = (np.frombuffer(x, "<i8") for x in (query_ids, query_rows, row_ids, row_rows))
        queries, rows = queries.reshape(-1, width), rows.reshape(-1, width)
        if self.lists is None or row_ids != self.ids or row_rows != self.rows:
            self.ids, self.rows, self.lists = row_ids, row_rows, sorted_lists(rows)
        key = query_ids + query_rows
        best = self.best.get(key, np.full((len(asking), self.k), -np.inf))
        found = block_top(queries, asking, rows, ids, self.k, self.lists, best[:, 0])
        # Ids are distinct within a block of queries, and a query's finds stand together.
        order = np.argsort(asking)
        q = order[np.searchsorted(asking, found[0], sorter=order)]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        new = np.full_like(best, -np.inf)
        new[q, place] = found[2]
        self.best[key] = np.sort(np.concatenate([best, new], axis=1), axis=1)[:, self.k :]
        return found


def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Vectors of one width gathered into blocks of at most ``size`` rows: ``width``, ids and values as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, list[int]]]] = {}

        def out(width: int) -> pa.RecordBatch:
            own = held.pop(width)
            data = [np.array([i for i, _ in own], "<i8").tobytes(), np.array([v for _, v in own], "<i8").tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), *(pa.array([x], pa.binary()) for x in data)], ["width", f"{name}_ids", f"{name}_rows"])

        for batch in batches:
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.setdefault(len(v), []).append((i, v))
                if len(held[len(v)]) == size:
                    yield out(len(v))
        for width in list(held):
            yield out(width)

    return rows.mapInArrow(run, f"width int, {name}_ids binary, {name}_rows binary")


def top_k(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k rows with the highest inner product for each row that meets the condition ``is_query``.

    Components become floor(scale * x), so scores are whole numbers and exact. Columns: query_id,
    rank (from 1), the id and the score; ties go to smaller ids, a row is not its own candidate,
    and a query with fewer candidates has fewer rows. Rows whose id or vector is null, or whose
    vector is empty or holds null or non-finite components, take no part; only vectors of
    one width are compared. Of rows that share a query's id, the smallest vector asks, and none is
    a candidate. Scaled components must stay below 2**28.
    """
    work = Workspace(vectors.sparkSession, "top-k")
    value = col(vector_col)
    sound = value.isNotNull() & col(id_col).isNotNull() & (F.size(value) > 0) & F.forall(value, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    scaled = F.transform(value, lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.where(sound)
    # Query blocks are copied to each lane of candidate blocks, so every pair of blocks meets once.
    lanes = max(1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = blocks(usable.select(col(id_col).alias("id"), scaled.alias("v")), BLOCK, "row").withColumn("lane", (F.monotonically_increasing_id() % lanes + F.spark_partition_id()) % lanes)
    queries = usable.where(is_query).groupBy(col(id_col).alias("id")).agg(F.min(scaled).alias("v"))
    asked = blocks(queries, QUERIES, "query")
    asked = asked.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))).withColumn("lane", F.col("lane").cast("long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(k)
        for batch in batches:
            for r in range(batch.num_rows):
                found = search.meet(*(batch.column(c)[r].as_py() for c in range(5)))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "id", "score"])

    # Candidates lead, so that all queries meet a block before the next one comes.
    pairs = rows.join(asked, ["width", "lane"]).select("width", "query_ids", "query_rows", "row_ids", "row_rows")
    found = work.save(pairs.mapInArrow(run, "query_id long, id long, score long"), "found")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
