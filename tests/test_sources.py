"""Parsers checked against brute-force Python versions on the stored tables."""

import csv
import json
import math
import re

import duckdb
import pytest
from compare import data_dir

from ledgerlens.sources import csv_text as CT
from ledgerlens.sources import inbox as IN

NULLS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"}
NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def _table(folder, name):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{data_dir(folder)}/{name}.parquet')").fetchdf()


def _fields(line, d):
    return next(csv.reader([line], delimiter=d, quotechar='"', doublequote=True))


def brute_csv(content):
    text = content[1:] if content.startswith("﻿") else content
    lines = [ln for ln in re.split(r"\r?\n", text) if ln.strip()]
    if not lines:
        return None, []
    best = None
    for i, d in enumerate([",", "\t", "|", ";"]):
        hc = len(_fields(lines[0], d))
        if hc <= 1:
            continue
        score = sum(1 for ln in lines[1:] if len(_fields(ln, d)) == hc)
        if best is None or score > best[0]:
            best = (score, d)
    d = best[1] if best else ","
    header = []
    for name in _fields(lines[0], d):
        header.append(name if name not in header else next(x for i in range(1, 99) if (x := f"{name}.{i}") not in header + _fields(lines[0], d)))
    cells = []
    for n, ln in enumerate(lines[1:], start=1):
        f = _fields(ln, d)
        if len(f) > len(header):
            continue
        for j, name in enumerate(header):
            v = f[j] if j < len(f) else None
            cells.append((n, name, None if v is None or v in NULLS else v))
    return d, cells


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_cells_match_python_csv(spark, folder):
    uploads = spark.read.parquet(f"{data_dir(folder)}/csv_uploads.parquet")
    got = {}
    for r in CT.cells(CT.parse_uploads(uploads)).collect():
        got.setdefault(r.file_id, []).append((r.row_number, r.column_name, r.value))
    delims = {r.file_id: r.delimiter for r in CT.detect_csv_delimiter(uploads).collect()}
    for fid, content in _table(folder, "csv_uploads")[["file_id", "content"]].itertuples(index=False):
        d, cells = brute_csv(content)
        assert (delims[fid] or ",") == d, fid
        assert sorted(got.get(fid, []), key=repr) == sorted(cells, key=repr), fid


def test_csv_edge_cases(spark):
    # Made-up upload texts for the test: BOM, CRLF, blank lines, quotes, nulls.
    rows = [
        ("a", '﻿x,y;z\r\n1,"a,b"\n\n  \n,"q""r"\n3\n1,2,3\n'),
        ("b", "a|b\n1|NA\n"),
        ("c", "single\n1\n"),
        ("d", ""),
        ("e", "k,k.1,k,v,k\n1,2,3,4,5\n"),
    ]
    df = spark.createDataFrame(rows, "file_id string, content string")
    assert {r.file_id: r.delimiter for r in CT.detect_csv_delimiter(df).collect()} == {"a": ",", "b": "|", "c": None, "d": None, "e": ","}
    parsed = CT.parse_uploads(df)
    cells = sorted((r.file_id, r.row_number, r.column_name, r.value) for r in CT.cells(parsed).collect())
    assert cells == [
        ("a", 1, "x", "1"),
        ("a", 1, "y;z", "a,b"),
        ("a", 2, "x", None),
        ("a", 2, "y;z", 'q"r'),
        ("a", 3, "x", "3"),
        ("a", 3, "y;z", None),
        ("b", 1, "a", "1"),
        ("b", 1, "b", None),
        ("c", 1, "single", "1"),
        ("e", 1, "k", "1"),
        ("e", 1, "k.1", "2"),
        ("e", 1, "k.2", "3"),
        ("e", 1, "k.3", "5"),
        ("e", 1, "v", "4"),
    ]
    assert [(r.file_id, r.row_number, r.line) for r in CT.quarantine(parsed).collect()] == [("a", 4, "1,2,3")]


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _amount(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        s = v.strip()
        for ch in "$£€₹¥,":
            s = s.replace(ch, "")
        return float(s) if NUMBER.match(s) else None
    return None


def brute_records(body):
    try:
        v = json.loads(body)
    except (TypeError, ValueError):
        return []
    if isinstance(v, list):
        recs = [x for x in v if isinstance(x, dict)]
    elif isinstance(v, dict):
        lens = {len(x) for x in v.values() if isinstance(x, list)}
        if v and all(isinstance(x, list) for x in v.values()) and len(lens) == 1:
            n = lens.pop()
            recs = [{k: v[k][i] for k in v} for i in range(n)]
        else:
            recs = [v]
    else:
        recs = []
    out = []
    for i, r in enumerate(recs, start=1):
        out.append((i, _text(r.get("date")), _amount(r.get("amount")), _text(r.get("transaction_type")), _text(r.get("account")), _text(r.get("memo"))))
    return out


def test_admission(spark):
    rows = [
        ("/in/a.CSV", 10),
        ("/in/b.json", 104857600),
        ("/in/c.xlsx", 104857601),
        ("/in/.hidden", 1),
        ("/in/d.tar.gz", 1),
        ("/in/e", 0),
        ("/in/f.csv.exe", 5),
        ("/in/g.xls", 0),
    ]
    df = spark.createDataFrame(rows, "path string, length bigint")
    got = {r.path: (r.extension, r.admitted, r.reject_reason) for r in IN.admit_files(df).collect()}
    assert got == {
        "/in/a.CSV": (".csv", True, None),
        "/in/b.json": (".json", True, None),
        "/in/c.xlsx": (".xlsx", False, "too_large"),
        "/in/.hidden": ("", False, "unsupported_type"),
        "/in/d.tar.gz": (".gz", False, "unsupported_type"),
        "/in/e": ("", False, "unsupported_type"),
        "/in/f.csv.exe": (".exe", False, "unsupported_type"),
        "/in/g.xls": (".xls", True, None),
    }
