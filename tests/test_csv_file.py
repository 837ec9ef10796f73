"""CSV files with line breaks inside quotes, read in many small parts, against Python's csv module."""

from __future__ import annotations

import csv
import random

import pytest

from featurescreen.sources.csv_file import csv_records
from featurescreen.sources.tables import InputError, load_table

NAMES = ["id", "share", "flag", "text", "a,b", "none"]


def write(path, rows, end="\n", mark=""):
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(mark)
        csv.writer(f, lineterminator=end).writerows(rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_across_parts(spark, tmp_path, end):
    # Made-up rows; some texts are longer than a part of the file.
    rng = random.Random(4)
    text = lambda: "".join(rng.choice(['"', ",", "\n", "\r\n", "é", "語", "word ", " x", '"\n"']) for _ in range(rng.choice([0, 1, 3, 9, 60, 900])))
    rows = [[str(k), f"{k / 7}", rng.choice(["true", "False"]), text() + "z", "007" if k else "x", ""] for k in range(300)]
    write(tmp_path / "sample.csv", [NAMES, *rows], end, mark="\ufeff" if end == "\n" else "")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert csv_records(spark, str(tmp_path)).select("block").distinct().count() > 20
        got = load_table(spark, str(tmp_path / "sample.csv"))
        assert got.dtypes == list(zip(NAMES, ["bigint", "double", "boolean", "string", "string", "double"]))
        have = sorted(tuple(r) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert have == [(int(r[0]), float(r[1]), r[2] == "true", r[3], r[4], None) for r in rows]


def test_missing_file_is_an_error(spark, tmp_path):
    with pytest.raises(InputError):
        load_table(spark, str(tmp_path / "absent.csv"))


def test_lines_without_quotes_pass_python_once(spark, tmp_path, capsys):
    write(tmp_path / "plain.csv", [["id", "word"], *([k, "x"] for k in range(50))])
    records = csv_records(spark, str(tmp_path / "plain.csv"))
    records.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert [r.text for r in records.orderBy("place").collect()] == ["id,word", *(f"{k},x" for k in range(50))]
