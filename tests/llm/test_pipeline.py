"""Stages of the corpus pipeline on repeated rows and rows without an id."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline


def words(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def left(table):
    return sorted(((r.doc_id, r.text) for r in table.collect()), key=str)


@pytest.mark.parametrize("written", [False, True])
@pytest.mark.parametrize("stage", [pipeline.distinct, pipeline.unlike])
def test_one_row_of_equal_ones_stays(spark, documents, tmp_path, stage, written):
    same, unnamed, mixed, alone = (words(k) for k in range(4))
    rows = [(1, same), (1, same), (None, unnamed), (None, unnamed), (None, mixed), (5, mixed), (1, alone), (None, None)]
    docs = documents(rows)
    if written:
        docs.repartition(3).write.parquet(f"{tmp_path}/docs")
        docs = spark.read.parquet(f"{tmp_path}/docs")
    out = stage(spark, docs, "")
    assert out.columns == docs.columns
    assert left(out) == sorted([(1, same), (None, unnamed), (5, mixed), (1, alone), (None, None)], key=str)


def test_repeated_rows_outlast_all_removals(spark, documents):
    docs = documents([(1, words(0)), (1, words(0)), (2, words(1))])
    for stage in (pipeline.distinct, pipeline.unlike, pipeline.unrepeated):
        docs = stage(spark, docs, "")
    assert left(docs) == [(1, words(0)), (2, words(1))]


def test_passages_are_cut_by_row(spark, documents):
    passage = words(9, 40)
    rows = [(None, f"{words(0)} {passage}"), (None, f"{words(1)} {passage}"), (3, words(2)), (3, words(3)), (None, None)]
    out = pipeline.unrepeated(spark, documents(rows), "").collect()
    assert sorted(r.text.strip() for r in out if r.text is not None) == sorted(words(k) for k in range(4))
    assert [r.n_chars for r in out if r.text is None] == [None] and len(out) == 5


def test_only_split_characters_go_with_a_passage(spark, documents):
    # Made-up text: the passage's edges fall within characters that share some of their bytes, and
    # replacement characters stand in the text itself.
    passage = words(9, 40)
    rows = [(1, f"a\N{REPLACEMENT CHARACTER}b\u00e9{passage}\u4e00z"), (2, f"cd\u0129{passage}\u4e01\N{REPLACEMENT CHARACTER}")]
    out = pipeline.unrepeated(spark, documents(rows), "")
    assert left(out) == [(1, "a\N{REPLACEMENT CHARACTER}bz"), (2, "cd\N{REPLACEMENT CHARACTER}")]


def test_toxic_rows_without_id_go(spark, documents, tmp_path):
    # Made-up words stand for toxic ones.
    rows = [(k, words(k) + " vilest grimmest foulest" * (k % 2)) for k in range(200)]
    spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    unnamed = [(None, words(900) + " vilest grimmest foulest"), (None, words(901))]
    out = pipeline.clean(spark, documents(rows + unnamed), str(tmp_path))
    assert left(out) == sorted([r for r in rows if r[0] % 2 == 0] + unnamed[1:], key=str)


def test_all_stages(spark, documents, tmp_path, word_bpe):
    """Made-up documents: one toxic, two equal, two nearly so, and two that share a passage."""
    passage = words(9, 40)
    rows = [(k, words(k, 90) + " vilest grimmest foulest" * (k < 40)) for k in range(80)]
    extra = [(100, words(70, 90).upper()), (101, words(71, 90) + " end"), (102, f"{words(102)} {passage}"), (103, f"{words(103)} {passage}"), (104, "")]
    documents(rows + extra).drop("id").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 40)) for k in range(80)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = sorted((r.doc_id, r.start, bytes(r.ids)) for r in pipeline.run(spark, str(tmp_path)).collect())
    ids = {}
    for i, _, part in pieces:
        ids[i] = ids.get(i, b"") + part
    want = {k: t for k, t in rows if 40 <= k and k != 70} | {100: extra[0][1], 102: words(102) + " ", 103: words(103) + " ", 104: ""}
    encode = Tokenizer.from_file(word_bpe).encode
    assert ids == {k: np.array([*encode(t, add_special_tokens=False).ids, 2], "<u4").tobytes() for k, t in want.items()}
    assert pipeline.run(spark, str(empty(spark, tmp_path))).collect() == []


def empty(spark, folder):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{folder}/none/{name}.parquet")
    return folder / "none"
