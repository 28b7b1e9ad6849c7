"""Spreadsheet (.xlsx) export: one workbook per upload, written on the executors.

Cells hold the written values: whole numbers of any size, and texts with
characters that XML has no place for. Workbooks are read in `file_rows`.
"""

from __future__ import annotations

import io
import math
import re
import sys
import uuid
import zipfile
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run inside Python workers; send them by value so
# executors need only the standard library and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows a sheet can hold below its header row.
SHEET_ROW_LIMIT = 1048575

_INVALID_XML = re.compile("[\x00-\x08\x0b-\x1f￾￿]")
_LOOKS_ESCAPED = re.compile(r"_(?=x[0-9A-Fa-f]{4}_)")

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
    "</Relationships>"
)
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
    "</Relationships>"
)


def _column_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _text(value: str) -> str:
    value = _LOOKS_ESCAPED.sub("_x005F_", value)
    value = _INVALID_XML.sub(lambda m: f"_x{ord(m.group()):04X}_", value)
    return escape(value)


def _cell(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return f'<c r="{ref}"><v>{repr(value) if isinstance(value, float) else value}</v></c>'
    if hasattr(value, "isoformat"):
        value = str(value)
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_text(str(value))}</t></is></c>'


def workbook_bytes(columns: list[str], rows) -> bytes:
    """An .xlsx file with one sheet: a header row, then `rows` (iterables)."""
    out = io.StringIO()
    out.write('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>')
    out.write('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
    letters = [_column_letter(i) for i in range(len(columns))]
    out.write('<row r="1">' + "".join(_cell(f"{letters[j]}1", c) for j, c in enumerate(columns)) + "</row>")
    for i, row in enumerate(rows, start=2):
        out.write(f'<row r="{i}">' + "".join(_cell(f"{letters[j]}{i}", v) for j, v in enumerate(row)) + "</row>")
    out.write("</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", _WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        z.writestr("xl/worksheets/sheet1.xml", out.getvalue())
    return buf.getvalue()


def _fs_for(path: str):
    import pyarrow.fs as pafs

    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def write_bytes(path: str, data: bytes) -> None:
    """Write a file under another name first, so that readers never see half of it."""
    fs, p = _fs_for(path)
    parent = p.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    unfinished = f"{parent}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(unfinished, compression=None) as f:
        f.write(data)
    fs.move(unfinished, p)


def read_bytes(path: str) -> bytes | None:
    """A file's content, or None where there is no such file."""
    fs, p = _fs_for(path)
    try:
        with fs.open_input_stream(p, compression=None) as f:
            return f.read()
    except FileNotFoundError:
        return None


def export_workbooks(df: DataFrame, key: str, order_by: list[str], out_dir: str, max_rows: int = SHEET_ROW_LIMIT) -> DataFrame:
    """One workbook per key value; groups above `max_rows` are refused.

    Row counts are computed first, so a refused group is never gathered;
    an accepted group holds at most one sheet's rows. Returns a manifest
    (key, rows_written, status, path).
    """
    columns = df.columns
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    accepted = df.join(counts.filter(F.col("_n") <= max_rows).select(key), key, "left_semi")

    def write_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in order_by])
        name = re.sub(r"[^A-Za-z0-9._-]", "_", str(table[key][0].as_py()))
        path = f"{out_dir}/{name}.xlsx"
        rows = (row.values() for batch in table.select(columns).to_batches(10_000) for row in batch.to_pylist())
        write_bytes(path, workbook_bytes(columns, rows))
        return pa.table({key: table[key][:1].cast(pa.string()), "rows_written": [len(table)], "path": [path]})

    written = accepted.groupBy(key).applyInArrow(write_group, f"`{key}` string, rows_written bigint, path string")
    manifest = counts.join(written, key, "left")
    return manifest.select(
        key,
        F.coalesce(F.col("rows_written"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.when(F.col("_n") <= max_rows, F.lit("written")).otherwise(F.lit("too_many_rows")).alias("status"),
        F.col("path"),
    )
