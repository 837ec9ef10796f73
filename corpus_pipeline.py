"""From a table of documents to packed training sequences, in five stages.

Toxic documents go, then exact copies but one, near-duplicates but one, passages that occur more
than once, and what is left is packed. Each stage reads what the one before has written.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurescreen.llm.exact_copies import exact_copies
from featurescreen.llm.packing import pack
from featurescreen.llm.queries import TOXIC, table, tokenizer_file
from featurescreen.llm.repeats import remove_repeats
from featurescreen.llm.simhash import near_duplicates
from featurescreen.llm.storage import Workspace
from featurescreen.llm.toxicity import drop_toxic, fit_toxicity


def keyed(docs: DataFrame, work: Workspace) -> DataFrame:
    """Every document as ``doc``, with a lasting ``row`` key that tells equal rows and null ids apart.

    Rows read from Parquet files have one: their place in their file. Others are written first.
    """
    doc = F.struct(*docs.columns).alias("doc")
    try:
        return docs.select(F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")).alias("row"), doc)
    except AnalysisException:
        return work.save(docs.select(F.struct(F.monotonically_increasing_id().alias("place")).alias("row"), doc), "rows")


def without(rows: DataFrame, dropped: DataFrame, work: Workspace, used: Workspace) -> DataFrame:
    """The documents whose row key isn't among those dropped, once the tables ``used`` to find these are removed.

    The keys are written first: Spark then knows their size, and moves no documents if they are few.
    """
    dropped = work.save(dropped, "dropped")
    used.discard_all()
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that the toxicity model rejects; it learns from the labelled ones."""
    return drop_toxic(docs, fit_toxicity(docs, table(spark, sf_dir, "labels")), TOXIC)


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: that with the largest id, a null id only if there is no other."""
    work, used = Workspace(spark, "distinct"), Workspace(spark, "exact-copies")
    rows = keyed(docs, work)
    # Nulls are the least in a struct's order; the row key settles equal ids.
    copies = exact_copies(rows.select(F.struct("doc.doc_id", "row").alias("key"), "doc.text"), "key", work=used)
    return without(rows, copies.where("not kept").select("key.row"), work, used)


def unlike(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near-duplicates: that with the smallest id, a null id only if there is no other."""
    work, used = Workspace(spark, "unlike"), Workspace(spark, "simhash")
    rows = keyed(docs, work)
    key = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "row")
    near = near_duplicates(rows.select(key.alias("key"), "doc.text"), "key", work=used)
    return without(rows, near.where("key.row != component_id.row").select("key.row"), work, used)


def unrepeated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 200 bytes or more that occur elsewhere; characters cut in two go as well."""
    # A row's other columns travel with its text, so nothing has to be joined to it afterwards.
    others = F.struct(F.col("text").isNull().alias("no_text"), F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"))
    found = remove_repeats(docs.select(others.alias("others"), "text"), "others", whole_characters=True)
    text = F.when(~F.col("others.no_text"), F.col("kept").cast("string"))
    rest = found.select("others.doc.*", text.alias("text"), (F.size("spans") > 0).alias("is_cut"))
    n_chars = F.when(F.col("is_cut"), F.length("text")).otherwise(F.col("n_chars"))
    return rest.withColumn("n_chars", n_chars).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their token ids, packed into sequences of at most 4096."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2, window=4096)


STAGES = [("toxicity", clean), ("exact dedup", distinct), ("near dedup", unlike), ("repeated passages", unrepeated), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents of a folder."""
    path = f"{Workspace(spark, 'pipeline').root}-{uuid.uuid4().hex[:8]}"
    docs = table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
