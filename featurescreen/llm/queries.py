"""Ready-made jobs over a folder of tables: each takes (spark, folder) and returns one table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurescreen.llm.collocations import collocations
from featurescreen.llm.exact_copies import exact_copies
from featurescreen.llm.filter_audit import filter_audit
from featurescreen.llm.language_model import score_texts
from featurescreen.llm.nbest import segment_texts
from featurescreen.llm.packing import pack
from featurescreen.llm.repeats import remove_repeats
from featurescreen.llm.shingle_join import shingle_components
from featurescreen.llm.simhash import near_duplicates
from featurescreen.llm.storage import Workspace
from featurescreen.llm.token_files import read_token_files, write_token_files
from featurescreen.llm.top_k import top_k
from featurescreen.llm.toxicity import fit_toxicity, score_toxicity

TOXIC = 0.3  # score from which a document counts as toxic


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents: SimHash of 3-word shingles, at most 2 bits apart."""
    return near_duplicates(table(spark, folder, "documents"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to coded files in id order, read them back, and digest what was read."""
    path = Workspace(spark, "token-files").path("ids")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents, letter case of A-Z aside, with the one that stays."""
    return exact_copies(table(spark, folder, "documents"))


def best_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The two best piece segmentations of all documents, and a checksum of the text that their ids decode to."""
    found = segment_texts(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    n_pieces = (F.length("ids") / 4).cast("long")
    return found.select("doc_id", "rank", "log_probability", n_pieces.alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), F.crc32("decoded").alias("decoded_crc32"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into sequences of at most 4096 token ids."""
    pieces = pack(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2, window=4096)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def remainder(name: str, parts: int) -> Column:
    """A fixed share of rows for each value: the CRC-32 of the id's digits, modulo ``parts``."""
    return F.crc32(F.col(name).cast("string").cast("binary")) % parts


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from three quarters of the labelled ids; the rest is held out."""
    docs, held_out = table(spark, folder, "documents"), remainder("doc_id", 4) == 2
    model = fit_toxicity(docs, table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of all documents under a language model, which leaves out a tenth of them when it learns."""
    held_out = remainder("doc_id", 10) == 0
    scored = score_texts(table(spark, folder, "documents"), "crc32(cast(cast(doc_id as string) as binary)) % 10 != 0")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest inner products with all other vectors for every vector whose id is divisible by 50."""
    return top_k(table(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once every 200-byte string that occurs elsewhere is removed."""
    cut = remove_repeats(table(spark, folder, "documents"), window=200)
    n_removed = F.col("n_bytes") - F.length("kept")
    return cut.select("doc_id", "n_bytes", n_removed.cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most cohesive phrases of two or three words in the documents of each language."""
    return collocations(table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters takes from the documents of a language, for every order of the filters."""
    return filter_audit(table(spark, folder, "documents"), table(spark, folder, "labels"))


def shingle_similarity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents that share at least 80 % of their distinct 5-word shingles."""
    return shingle_components(table(spark, folder, "documents"))
