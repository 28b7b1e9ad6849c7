"""Workbooks, downloads, requests, and all sources in one ledger. All files here are made up for the tests."""

import io
import json
import zipfile

import pytest
from ledgerlens.plans.all_sources import ingest_all_sources
from ledgerlens.sources import file_rows, workbooks
from ledgerlens.sources.fetch import fetch_requests
from ledgerlens.sources.sheets import Unreadable

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: str, settings: str = "") -> bytes:
    """A workbook whose first sheet lies in sheet2.xml."""
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{RELATIONS}">{settings}<sheets><sheet name="B" r:id="r7"/><sheet name="A" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="r1" Target="worksheets/sheet1.xml"/><Relationship Id="r7" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="d/m/yy h:mm"/>'
        '<numFmt numFmtId="171" formatCode="#,##0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f"<sst {MAIN}><si><t>k</t></si><si><r><t>in </t></r><r><t>runs</t></r><rPh><t>aid</t></rPh></si></sst>",
        "xl/worksheets/sheet1.xml": f'<worksheet {MAIN}><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>",
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return out.getvalue()


ROWS = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>0</v></c><c r="D1" t="inlineStr"><is><t>d</t></is></c></row>'
    '<row r="2"><c r="A2" s="1"><v>45658</v></c><c r="B2" s="2"><v>45658.75</v></c><c r="D2" s="3"><v>12</v></c></row>'
    '<row r="5"><c r="B5" t="s"><v>1</v></c><c r="C5" t="b"><v>1</v></c><c r="D5" t="str"><v>_x0041_b</v></c></row>'
)


def test_first_sheet_dates_and_blank_rows():
    header, rows = file_rows.read_workbook(workbook(ROWS))
    assert header == ["k", "k.1", "column_3", "d"]
    empty = [None] * 4
    assert list(rows) == [["2025-01-01", "2025-01-01 18:00:00", None, "12"], empty, empty, [None, "in runs", "true", "Ab"]]
    _, rows = file_rows.read_workbook(workbook(ROWS, '<workbookPr date1904="1"/>'))
    assert next(rows)[0] == "2029-01-02"


@pytest.mark.parametrize("content", [b"", b"PK\x03\x04", workbook(ROWS)[:900], workbook("<row>"), workbook('<row><c t="s"><v>9</v></c></row>')])
def test_damaged_workbooks_are_told_apart(content):
    with pytest.raises(Unreadable):
        list(file_rows.read_workbook(content)[1])


def test_workbooks_give_back_what_was_written(spark, tmp_path):
    texts = ["a\rb\r\nc", "_x0041_", "_x005F_", " tab\t ", "\x01", "01", None]
    rows = [("u", i, 9007199254740993 if i % 2 else None, text) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "file_id string, n int, big bigint, memo string")
    workbooks.export_workbooks(table, "file_id", ["n"], str(tmp_path)).collect()
    back = file_rows.workbook_rows(file_rows.read_folder(spark, str(tmp_path))).orderBy("row_number").collect()
    assert [r.fields for r in back] == [["u", str(i), str(big) if big else None, text] for _, i, big, text in rows]


def test_downloads_are_read_by_their_format(spark):
    book, late = workbook(ROWS), '[{"b": 1, "a": {"x": [1.50]}}, {"c": "é", "a": null}]'.encode()
    files = [
        ("h/1.csv?v=2", 200, b"a,b\n1,NA\n1,2,3\n"),
        ("h/2.XLSX", 200, book),
        ("h/3", 200, late),
        ("h/4", 200, book),
        ("h/5.json", 200, late[:30]),
        ("h/6.csv", 404, b"gone"),
        ("h/7.csv", 200, b" \n"),
        ("h/8.csv", None, None),
    ]
    rows = file_rows.downloaded_rows(spark.createDataFrame(files, "url string, status_code int, content binary")).collect()
    assert {r.source_id: r.reason for r in rows if r.reason} == {
        "h/5.json": "not valid JSON",
        "h/6.csv": "status 404",
        "h/7.csv": "no text",
        "h/8.csv": "status none",
    }
    found = {(r.source_id, r.row_number): dict(zip(r.header, r.fields, strict=True)) for r in rows if not r.reason}
    assert found["h/1.csv?v=2", 1] == {"a": "1", "b": None} and ("h/1.csv?v=2", 2) not in found
    assert found["h/3", 1] == {"b": "1", "a": '{"x":[1.5]}', "c": None} and list(found["h/3", 2]) == ["b", "a", "c"]
    assert found["h/2.XLSX", 4] == found["h/4", 4]


def test_requests_carry_everything_and_are_sent_once(spark, tmp_path):
    sent = tmp_path / "sent"
    sent.mkdir()

    def transport(method, url, headers, body, timeout):
        number = len(list(sent.glob(f"{headers['n']}-*")))
        (sent / f"{headers['n']}-{number}").write_text(json.dumps([method, url, headers, body and body.decode()]))
        if headers["n"] == "3":
            raise ConnectionError("no answer")
        return (503 if number == 0 and headers["n"] == "2" else 200), b"a\n\x00b"

    rows = [
        (1, "http://h/x?a=1", "GET", {"n": "1"}, {"q": "é &", "z": None}, None),
        (2, "http://h/y", "POST", {"n": "2"}, {"ignored": "1"}, '{"k": [1]}'),
        (3, "http://h/z", "POST", {"n": "3"}, None, None),
    ]
    requests = spark.createDataFrame(rows, "request_id int, url string, method string, headers map<string,string>, params map<string,string>, data string")
    for _ in range(2):
        found = fetch_requests(requests, str(tmp_path / "answers"), transport, pause=0.0)
        got = {r.request_id: (r.status_code, r.content and bytes(r.content), r.error) for r in found.collect()}
        assert got == {1: (200, b"a\n\x00b", None), 2: (200, b"a\n\x00b", None), 3: (None, None, "ConnectionError: no answer")}
    calls = {path.name: json.loads(path.read_text()) for path in sent.iterdir()}
    assert sorted(calls) == ["1-0", "2-0", "2-1", "3-0"]
    assert calls["1-0"] == ["GET", "http://h/x?a=1&q=%C3%A9+%26", {"n": "1"}, None]
    assert calls["2-1"] == ["POST", "http://h/y", {"n": "2", "Content-Type": "application/json"}, '{"k": [1]}']


def test_columns_fill_the_ledger_by_role(spark, tmp_path):
    tables = {
        "csv_uploads": ("file_id string, content string", [("u", "value;Amount;Direction;Txn Date;customer_id\n$1,000.50;7; CR;3/4/2025; 12\n;;;;\n")]),
        "workbook_files": ("path string, content binary", [("w", workbook(ROWS))]),
        "remote_files": ("url string, status_code int, content binary", [("r.json", 200, b'[{"x": 1}, {"sum": 5, "date": "2025-01-02"}]')]),
        "api_payloads": ("payload_id bigint, file_id string, status_code int, request_url string, body string", [(5, "f", 200, "", '{"amount": 3, "account": 8}')]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/in/{name}.parquet")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in ingest_all_sources(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    blank = (None,) * 4
    assert found == {
        ("csv", "u", 1): ("2025-03-04", 1000.5, "Credit", " 12"),
        ("csv", "u", 2): blank,
        **{("workbook", "w", i): blank for i in range(1, 5)},
        ("remote", "r.json", 1): blank,
        ("remote", "r.json", 2): ("2025-01-02", 5.0, None, None),
        ("api", "5", 1): (None, 3.0, None, "8"),
    }
