"""JSON records with any fields, and CSV files as typed tables, against plain Python."""

import json
import random

import pytest
from ledgerlens.sources.csv_tables import load_csv_tables, read_csv_files
from ledgerlens.sources.json_records import walk_records


def put_together(rows):
    """A record from its leaves; members named 0, 1, ... are an array."""
    if len(rows) == 1 and rows[0][0] == []:
        _, kind, text, number = rows[0]
        return {"string": text, "boolean": text == "true", "number": number, "null": None, "object": {}, "array": []}[kind]
    inside = {}
    for (first, *rest), *value in rows:
        inside.setdefault(first, []).append((rest, *value))
    built = {key: put_together(members) for key, members in inside.items()}
    if sorted(built) == sorted(str(i) for i in range(len(built))):
        return [built[str(i)] for i in range(len(built))]
    return built


def records_by_key(rows, key):
    found = {}
    for r in rows:
        steps = [x.replace("~1", "/").replace("~0", "~") for x in r.pointer.split("/")[1:]]
        found.setdefault((r[key], r.record_no), []).append((steps, r.kind, r.text_value, r.number_value))
    return {place: put_together(leaves) for place, leaves in found.items()}


def plain_records(text):
    value = json.loads(text, parse_int=float)
    if isinstance(value, list):
        return [x for x in value if isinstance(x, dict)]
    if not isinstance(value, dict):
        return []
    columns = list(value.values())
    if columns and all(isinstance(c, list) for c in columns) and len(set(map(len, columns))) == 1:
        return [{k: c[i] for k, c in value.items()} for i in range(len(columns[0]))]
    return [value]


# Payload texts made up for the test.
TEXTS = {
    1: '[{"a": {"b~/c": [1, [], {}, [2.5, null]], "é": "\\u00e9\\n"}, "n": -1e3}, 7, {"k": true, "k": false}, {}]',
    2: '{"x": [1, {"y": "01"}], "": ["2025-01-01", "null"]}',
    3: '{"x": [1, 2], "y": [1]}',
    4: '{"x": [], "y": []}',
    5: '"only text"',
    6: '{"big": 12345678901234567890123, "deep": ' + "[" * 300 + '"end"' + "]" * 300 + "}",
}
BROKEN = {7: '{"a": 1', 8: None, 9: '{"a": NaN}', 10: "a,b\n1,2", 11: "", 12: '{"a": 1} x'}


def test_records_can_be_rebuilt(spark):
    texts = spark.createDataFrame(list({**TEXTS, **BROKEN}.items()), "id bigint, body string")
    rows = walk_records(texts, ["id"]).collect()
    assert {r.id: r.reason for r in rows if r.reason} == dict.fromkeys(BROKEN, "invalid_json")
    expected = {(i, n): record for i, text in TEXTS.items() for n, record in enumerate(plain_records(text), start=1)}
    assert records_by_key([r for r in rows if not r.reason], "id") == expected


def test_half_surrogates_and_depth_do_not_end_the_job(spark):
    texts = [(1, '{"a": "\\ud800x"}'), (2, '{"a": ' + "[" * 200_000 + "]" * 200_000 + "}")]
    rows = {r.id: r for r in walk_records(spark.createDataFrame(texts, "id bigint, body string"), ["id"]).collect()}
    assert rows[1].text_value == "�x" and rows[2].reason == "nested_too_deeply"


# File texts made up for the test.
FILES = [
    ("a", "n,v,Date,e,file_id\n1, TRUE ,2025-01-01,,x\n 2,false,NA,,y\n3,true,2025-01-02,,\n4,5,6,7,8,9\n"),
    ("b", "n;v;Date;e;file_id\n-4;null;junk;;z\n9223372036854775807;False;;;z\n"),
    ("c", "n,v\n1,2\n1,9223372036854775808\n"),
    ("d", "n,v\n1.5e3,+3\n"),
    ("e", "n\n"),
    ("f", "date,Date\n1,2\n1,2\n"),
    ("g", ""),
]


def test_files_with_one_header_become_one_typed_table(spark, tmp_path):
    results = []
    for turn in range(2):
        files = random.Random(turn).sample(FILES, len(FILES))
        out = str(tmp_path / str(turn))
        frame = spark.createDataFrame(files, "file_id string, content string").repartition(3)
        results.append({(r.header, r.position): tuple(r)[2:] for r in load_csv_tables(frame, out).collect()})
    assert results[0] == results[1] == {
        ("n,v,Date,e,file_id", 1): ("n", "bigint", 2, 5, 0),
        ("n,v,Date,e,file_id", 2): ("v", "boolean", 2, 5, 1),
        ("n,v,Date,e,file_id", 3): ("Date", "string", 2, 5, 2),
        ("n,v,Date,e,file_id", 4): ("e", "double", 2, 5, 5),
        ("n,v,Date,e,file_id", 5): ("file_id", "string", 2, 5, 1),
        ("n,v", 1): ("n", "double", 2, 3, 0),
        ("n,v", 2): ("v", "double", 2, 3, 0),
        ("n", 1): ("n", "double", 1, 0, 0),
        ("date,Date", 1): ("date", "bigint", 1, 2, 0),
        ("date,Date", 2): ("Date", "bigint", 1, 2, 0),
    }
    tables = {tuple(t.columns): t for t in (spark.read.parquet(str(p)) for p in (tmp_path / "1" / "tables").iterdir())}
    rows = tables["file_id", "row_number", "n", "v", "Date", "e", "file_id_5"].orderBy("file_id", "row_number").collect()
    assert [tuple(r)[:5] for r in rows] == [
        ("a", 1, 1, True, "2025-01-01"),
        ("a", 2, 2, False, None),
        ("a", 3, 3, True, "2025-01-02"),
        ("b", 1, -4, None, "junk"),
        ("b", 2, 9223372036854775807, False, None),
    ]
    assert ("file_id", "row_number", "date", "Date_2") in tables
    assert [r.line for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["4,5,6,7,8,9"]


def test_csv_files_are_read_by_path(spark, tmp_path):
    (tmp_path / "in" / "deep").mkdir(parents=True)
    (tmp_path / "in" / "a.csv").write_bytes("﻿x,y\r\n1,é\r\n".encode())
    (tmp_path / "in" / "deep" / "b.csv").write_bytes(b"x,y\n2,\xff\n")
    (tmp_path / "in" / "notes.txt").write_text("x,y\n3,4\n")
    found = load_csv_tables(read_csv_files(spark, str(tmp_path / "in")), str(tmp_path / "out")).collect()
    assert {(r.column_name, r.data_type, r.file_count, r.row_count) for r in found} == {("x", "bigint", 2, 2), ("y", "string", 2, 2)}
