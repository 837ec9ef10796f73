"""Uploaded CSV lines parse like Python's csv module applied with the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import re

from featurescreen.sources.upload_csv import UPLOAD_COLUMNS, parse_upload_lines

HEADER = ",".join(c for c, _ in UPLOAD_COLUMNS)
# Made-up uploaded files for the test: odd but realistic lines, including broken ones.
FILES = {
    "a.csv": [
        "﻿" + HEADER + "\r",
        '1,2024-01-02 03:04:05, 41 ,"1,250,000",100.5,12,700,0,Köln,"said ""ok"", later",0\r',
        "2,2024-01-02 03:04:06,NA,NaN,200,null,N/A,30,Lyon,,1\r",
        "\r",
        "3,2024-01-02 03:04:07,33,5000,300,6,650,0,Paris\r",
        "4,2024-13-02 03:04:07,33,5000,300,6,650,0,Paris,x,0\r",
        "5,2024-01-02 03:04:08,33,5e3,1.5d,6,650,0, Nice ,n/a,NULL\r",
        '6,2024-01-02 03:04:09,33,5000,300,6,650,0,"Saint, Malo","""quoted""",1\r',
    ],
    "b.csv": [
        HEADER,
        "7,2024-02-01 00:00:00,50,1000.0,10,3,-9999,90,  ,   ,0",
        "8,2024-02-01 00:00:00,50.5,1000.0,10,3,700,90,X,Y,0",
        "",
    ],
    "c.csv": [
        "id,when,age",
        "9,2024-02-01 00:00:00,50,1000.0,10,3,700,90,X,Y,0",
    ],
}
MISSING = {"", "na", "nan", "null", "n/a"}


def reference(files):
    accepted, rejected = {}, set()
    for name, lines in files.items():
        header = lines[0].lstrip("﻿")
        header = header[:-1] if header.endswith("\r") else header
        good_header = [h.strip() for h in header.split(",")] == [c for c, _ in UPLOAD_COLUMNS]
        for no, raw in enumerate(lines[1:], start=2):
            line = raw.lstrip("﻿")
            line = line[:-1] if line.endswith("\r") else line
            if line == "":
                continue
            if not good_header:
                rejected.add((name, no))
                continue
            fields = next(csv.reader([line]))
            if len(fields) != len(UPLOAD_COLUMNS):
                rejected.add((name, no))
                continue
            row, ok = [], True
            for f, (_, kind) in zip(fields, UPLOAD_COLUMNS):
                t = f.strip()
                if t.lower() in MISSING:
                    row.append(None)
                elif kind == "bigint" and re.fullmatch(r"[+-]?\d+", t):
                    row.append(int(t))
                elif kind == "double" and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
                    row.append(float(t))
                elif kind == "timestamp" and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
                    try:
                        row.append(dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S"))
                    except ValueError:
                        ok = False
                elif kind == "string":
                    row.append(f)
                else:
                    ok = False
            if ok:
                accepted[(name, no)] = tuple(row)
            else:
                rejected.add((name, no))
    return accepted, rejected


def test_parse_matches_python_csv(spark):
    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    parsed = parse_upload_lines(lines)
    got = {(r["file_name"], r["line_no"]): tuple(r)[2:] for r in parsed.accepted.collect()}
    bad = {(r["file_name"], r["line_no"]) for r in parsed.quarantined.where("line_no > 1").collect()}
    want, want_bad = reference(FILES)
    assert got == want
    assert bad == want_bad
    reasons = {r["file_name"] for r in parsed.quarantined.where("reason = 'bad_header'").collect()}
    assert reasons == {"c.csv"}
