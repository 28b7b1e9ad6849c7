"""Rows of uploaded and downloaded files of any kind in one shape.

Every row has the file's `header` (column names in order) and its `fields` (texts
in the same order, null where missing), so files with unlike columns share a table.
A file that can't be read gives one row with nothing but a `reason`.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import csv_tables, csv_text, json_records, sheets

# Functions of these modules run inside Python workers; send them by value.
for _module in (sys.modules[__name__], sheets):
    cloudpickle.register_pickle_by_value(_module)

SCHEMA = "source_id string, row_number bigint, header array<string>, fields array<string>, reason string"
#: Rows handed on at once.
BATCH_ROWS = 5_000


def numbered_names(names: list[str]) -> list[str]:
    """Repeated names get .1, .2 and so on, passing over numbers that the names themselves use."""
    done: list[str] = []
    for name in names:
        number = 0
        free = name
        while free in done or (number and free in names):
            number += 1
            free = f"{name}.{number}"
        done.append(free)
    return done


def read_workbook(content: bytes) -> tuple[list[str], Iterator[list[str | None]]]:
    """Header (first row of the first sheet) and data rows; columns without a name are `column_<position>`."""
    rows = sheets.sheet_rows(content)
    first = next(rows, {})
    width = max(first, default=-1) + 1
    header = numbered_names([first.get(i) or f"column_{i + 1}" for i in range(width)])
    return header, ([row.get(i) for i in range(width)] for row in rows)


def _json_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def read_json(content: bytes) -> tuple[list[str], Iterator[list[str | None]]]:
    """Records of a JSON file; its keys are the header, in order of first appearance."""
    try:
        records = list(json_records.records_of(json_records.parse_json(content.decode("utf-8-sig"), int)))
    except (ValueError, RecursionError) as error:
        raise sheets.Unreadable("not valid JSON") from error
    header = list(dict.fromkeys(key for record in records for key in record))
    return header, ([_json_text(record.get(key)) for key in header] for record in records)


def _decode(files: DataFrame, read: Callable[[bytes], tuple[list[str], Iterator[list[str | None]]]]) -> DataFrame:
    """Rows of files (source_id, content) that one Python function reads, each file on its own."""
    names = ["source_id", "row_number", "header", "fields", "reason"]
    types = [pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.string()), pa.string()]

    def rows(source: str, content: bytes | None) -> Iterator[tuple]:
        try:
            header, fields = read(content or b"")
            for number, values in enumerate(fields, start=1):
                yield source, number, header, values, None
        except sheets.Unreadable as error:
            yield source, None, None, None, str(error)

    def pack(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for batch in batches:
            for source, content in zip(*batch.columns, strict=True):
                for row in rows(source.as_py(), content.as_py()):
                    found.append(row)
                    if len(found) == BATCH_ROWS:
                        yield pack(found)
                        found = []
        if found:
            yield pack(found)

    return files.select("source_id", "content").mapInArrow(run, SCHEMA)


def workbook_rows(files: DataFrame) -> DataFrame:
    """Rows of workbooks (source_id, content)."""
    return _decode(files, read_workbook)


def json_rows(files: DataFrame) -> DataFrame:
    """Rows of JSON files (source_id, content)."""
    return _decode(files, read_json)


def csv_rows(files: DataFrame) -> DataFrame:
    """Rows of CSV texts (source_id, content), binary or text; lines with more fields than the header are left out."""
    text = F.make_valid_utf8(F.col("content").cast("string")).alias("content")
    parsed = csv_text.parse_uploads(files.select(F.col("source_id").alias("file_id"), text))
    rows = csv_tables.table_rows(parsed).select(
        F.col("file_id").alias("source_id"), "row_number", "header", "fields", F.lit(None).cast("string").alias("reason")
    )
    blank = files.where(~F.coalesce(text.rlike(r"[^\s\x{FEFF}]"), F.lit(False)))
    return rows.unionByName(blank.select(F.col("source_id").cast("string"), F.lit("no text").alias("reason")), allowMissingColumns=True)


def format_of(url: Column, content: Column) -> Column:
    """csv, json or xlsx: by the name's ending, else by how the content begins and whether it is JSON, else csv."""
    ending = F.lower(F.regexp_extract(url, r"\.([A-Za-z]+)(?:[?#].*)?$", 1))
    zipped = F.hex(F.substring(content, 1, 4)) == "504B0304"
    return (
        F.when(ending.isin("csv", "json", "xlsx"), ending)
        .when(zipped, F.lit("xlsx"))
        .when(F.try_parse_json(F.make_valid_utf8(content.cast("string"))).isNotNull(), F.lit("json"))
        .otherwise(F.lit("csv"))
    )


def downloaded_rows(responses: DataFrame) -> DataFrame:
    """Rows of downloaded files (url, status_code, content), each read by its own format."""
    named = responses.withColumn("source_id", F.col("url"))
    good = named.where("status_code = 200").withColumn("format", format_of(F.col("url"), F.col("content")))
    refused = named.where("status_code is null or status_code != 200").select(
        "source_id", F.concat(F.lit("status "), F.coalesce(F.col("status_code").cast("string"), F.lit("none"))).alias("reason")
    )
    readers = {"csv": csv_rows, "json": json_rows, "xlsx": workbook_rows}
    found = [read(good.where(F.col("format") == kind).select("source_id", "content")) for kind, read in readers.items()]
    return found[0].unionByName(found[1]).unionByName(found[2]).unionByName(refused, allowMissingColumns=True)


def read_folder(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """`source_id` (the path) and `content` of the files under a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(folder)
    return files.select(F.col("path").alias("source_id"), "content")


def row_cells(rows: DataFrame) -> DataFrame:
    """One row per cell: source_id, row_number, column_name, value. Blank rows keep their empty cells."""
    cells = rows.where("row_number is not null").select("source_id", "row_number", F.explode(F.arrays_zip("header", "fields")).alias("c"))
    return cells.select("source_id", "row_number", F.col("c.header").alias("column_name"), F.col("c.fields").alias("value"))
