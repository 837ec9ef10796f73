"""What each quality filter removes, loses and repeats, for every order of applying them.

Each filter has a stored table of the documents that fail it. Anti-joins with those tables leave the
survivors of a set of filters; what one more filter removes, and which labelled documents go with
that, follows from the survivors before and after it. Semi-joins count all that fail a filter, and so
those of its failures that are gone already.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurescreen.functions.columns import col
from featurescreen.llm.batches import slices, utf8
from featurescreen.llm.storage import Workspace

FILTERS = {
    "A": "under 200 words",
    "B": "under half of the words are distinct",
    "C": "over 3 % of the characters are capitals A-Z",
    "D": "holds one of # $ % & * |",
    "E": "text of a document with a smaller id",
}
NOT_CAPITAL = bytes(c for c in range(256) if not 65 <= c <= 90)
FOLLOWING = bytes(range(0x80, 0xC0))  # bytes after the first of a character
SIGNS = b"#$%&*|"


def failures(text: bytes) -> str:
    """Letters of the filters that a text fails by itself."""
    words = text.split()
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(text.translate(None, NOT_CAPITAL)) > 3 * len(text.translate(None, FOLLOWING)),
        "D": len(text.translate(None, SIGNS)) < len(text),
    }
    return "".join(name for name, fails in tests.items() if fails)


def check_texts(rows: DataFrame) -> DataFrame:
    """``own`` failures and a digest of each text, beside the row's id and part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(1).to_pylist()
            own, digest = [failures(t) for t in texts], [hashlib.sha256(t).digest() for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(own, pa.string()), pa.array(digest, pa.binary())], ["id", "part", "own", "digest"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, part string, own string, digest binary")


def survivor_counts(rows: DataFrame, failed: DataFrame, work: Workspace) -> DataFrame:
    """(part, gone, n, good, toxic): documents that pass every filter of the set ``gone``, a bitmap."""
    left, counts, final = rows.withColumns({"gone": F.lit(0), "last": F.lit(-1)}), [], len(FILTERS) - 1
    for size in range(len(FILTERS) + 1):
        if size:
            # A set grows by filters after its last one, so that every set is reached once.
            more = left.where(F.col("last") < final).withColumn("next", F.explode(F.sequence(F.col("last") + 1, F.lit(final))))
            alive = more.join(failed, (more["row"] == failed["row"]) & (more["next"] == failed["filter"]), "left_anti")
            left = work.save(alive.select(*rows.columns, F.expr("gone | shiftleft(1, next)").alias("gone"), F.col("next").alias("last")), f"survivors-{size}")
        counts.append(left.groupBy("part", "gone").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))
    out = counts[0]
    for more in counts[1:]:
        out = out.union(more)
    return work.save(out, "counts")


def failure_counts(rows: DataFrame, failed: DataFrame) -> DataFrame:
    """(part, bit, fails): documents in the failing table of each filter, whichever others they fail."""
    each = rows.select("row", "part", F.explode(F.sequence(F.lit(0), F.lit(len(FILTERS) - 1))).alias("next"))
    found = each.join(failed, (each["row"] == failed["row"]) & (each["next"] == failed["filter"]), "left_semi")
    return found.groupBy("part", F.expr("shiftleft(1, next)").alias("bit")).agg(F.count("*").alias("fails"))


def filter_audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Counts for each part, order of the filters in `FILTERS`, and step of that order.

    ``kept``: documents left after the step; ``removed``: those that it takes; ``redundant``: those
    that fail its filter but are gone already; ``unique_fails``: those that fail no other filter;
    ``good_lost`` and ``toxic_lost``: removed documents with label quality or toxic 1; ``shapley``:
    what the step's filter removes, summed over all orders. Counts are within the part.

    A null part is an empty string, a null text is empty, a null id comes after all others, and each
    of several rows with one id is a document. An id with several labels has a label if any row
    does. An empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "filter-audit")
    texts = docs.select(col(id_col).alias("id"), utf8(text_col).alias("text"), F.coalesce(col(part_col), F.lit("")).alias("part"))
    rows = work.save(check_texts(texts).withColumn("row", F.monotonically_increasing_id()), "documents")

    copies = rows.groupBy("digest").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1 and least is not null")
    later = rows.join(copies, "digest").where("id is null or id > least").select("row", F.lit("E").alias("name"))
    alone = rows.select("row", F.explode(F.split("own", "")).alias("name")).where("name != ''")
    position = F.instr(F.lit("".join(FILTERS)), F.col("name")) - 1
    alone.union(later).select("row", position.alias("filter")).write.partitionBy("filter").parquet(work.path("failed"))
    failed = docs.sparkSession.read.schema("row long, filter int").parquet(work.path("failed"))

    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    labelled = work.save(rows.select("row", "id", "part").join(marks, "id", "left").select("row", "part", "good", "toxic"), "labelled")
    counts = survivor_counts(labelled, failed, work)
    fails = work.save(failure_counts(labelled, failed), "failures")

    steps = []
    for order in permutations(FILTERS):
        gone = 0
        for k, name in enumerate(order):
            bit = 1 << list(FILTERS).index(name)
            steps.append(("".join(order), k + 1, gone, gone | bit, bit))
            gone |= bit
    everything = (1 << len(FILTERS)) - 1

    def of(prefix: str, gone: str) -> DataFrame:
        return counts.select(F.col("part"), F.col("gone").alias(gone), *(F.col(c).alias(f"{prefix}_{c}") for c in ("n", "good", "toxic")))

    # At most 32 rows for each part from here on, and 600 for each in the result.
    sets = F.array(*(F.struct(*(F.lit(v).alias(c) for c, v in zip(("before", "after", "bit"), x))) for x in sorted({x[2:] for x in steps})))
    found = counts.where("gone = 0").select("part", F.inline(sets))
    found = found.join(of("b", "before"), ["part", "before"], "left").join(of("a", "after"), ["part", "after"], "left").na.fill(0)
    found = found.select("part", "before", "after", "bit", F.col("a_n").alias("kept"), *((F.col(f"b_{c}") - F.col(f"a_{c}")).alias(name) for c, name in (("n", "removed"), ("good", "good_lost"), ("toxic", "toxic_lost"))))
    alone = found.where(F.col("after") == everything).select("part", "bit", F.col("removed").alias("unique_fails"))
    fails = found.where("before = 0").select("part", "bit", F.col("removed").alias("fails"))
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, after int, bit int")
    result = orders.join(found, ["before", "after", "bit"]).join(alone, ["part", "bit"]).join(fails, ["part", "bit"], "left").na.fill(0, ["fails"])
    total = result.groupBy("part", "bit").agg(F.sum("removed").alias("shapley"))
    return result.join(total, ["part", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
