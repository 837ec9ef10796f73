"""Scores turned into probabilities by the best-fitting rising step curve (isotonic regression)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = "block int, min_score double, max_score double, n long, n_pos long"


def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge neighbouring blocks, given by rising score, until the share of positives rises strictly."""
    blocks: list[list] = []
    for pdf in batches:
        for lowest, highest, n, n_pos in zip(*(pdf[c].tolist() for c in ("min_score", "max_score", "n", "n_pos"))):
            # Shares are compared as products of whole numbers, which Python keeps exact.
            while blocks and blocks[-1][3] * n >= n_pos * blocks[-1][2]:
                lowest, _, more, more_pos = blocks.pop()
                n, n_pos = n + more, n_pos + more_pos
            blocks.append([lowest, highest, n, n_pos])
    yield pd.DataFrame([(k, *b) for k, b in enumerate(blocks, start=1)], columns=["block", "min_score", "max_score", "n", "n_pos"])


def rising_blocks(counts: DataFrame) -> DataFrame:
    """(block, min_score, max_score, probability, n, n_pos) of the least-squares rising curve for (score, n, n_pos).

    Blocks merged within a range of scores stay merged in the whole curve, so ranges are pooled in
    parallel and one task pools what they leave. Those are few: shares that rise strictly within a
    range need ever larger blocks, so N rows make fewer than N ** (2/3) of them in each range.
    """
    one_each = counts.select(F.lit(0).alias("block"), F.col("score").alias("min_score"), F.col("score").alias("max_score"), "n", "n_pos")
    parts = one_each.repartitionByRange("min_score").sortWithinPartitions("min_score").mapInPandas(pool, BLOCKS)
    whole = parts.repartition(1).sortWithinPartitions("min_score").mapInPandas(pool, BLOCKS)
    return whole.select("block", "min_score", "max_score", (F.col("n_pos") / F.col("n")).alias("probability"), "n", "n_pos")


def block_of(score: Column, starts: list[float]) -> Column:
    """The last block whose lowest score is reached, or the first; ``starts`` are the blocks' lowest scores."""
    edges = np.array(starts, dtype=float)

    @F.pandas_udf("int")
    def place(s: pd.Series) -> pd.Series:
        return pd.Series(np.maximum(np.searchsorted(edges, s.to_numpy(float), "right"), 1))

    return place(score)
