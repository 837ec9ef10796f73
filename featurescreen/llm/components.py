"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurescreen.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long) other than each component's smallest.

    A component is named after its smallest node. Each round first moves a node's larger neighbours
    to its smallest one, then links all smaller neighbours of a node; components become stars
    after a number of rounds that grows with the logarithm of their size. Self-links and nulls
    are ignored. Hot nodes are only ever the probe side of a join, which Spark can split.
    """
    pairs = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("a != b").distinct()
    pairs, seen = work.save(pairs, "links-0"), None
    for n in count(1):
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state[0] == 0 or state == seen:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        seen = state
        top = pairs.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("top"))
        pairs = pairs.join(top, "lo", "left").select("hi", F.coalesce("top", "lo").alias("lo")).distinct()
        top = pairs.groupBy("hi").agg(F.min("lo").alias("top"))
        moved = pairs.join(top, "hi").select(F.when(F.col("lo") == F.col("top"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("top").alias("lo"))
        pairs = work.save(moved.distinct(), f"links-{n}")
        work.discard(f"links-{n - 1}")
