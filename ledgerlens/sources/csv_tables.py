"""CSV files with the same header as one typed table.

What a column can hold is a set of types that every value narrows. Narrowing is
the same in any order and can be done in parts, so each task narrows the types
of its own files and Spark joins the results, however many files share a header.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import parse_number, strip
from ledgerlens.sources import csv_text as CT

#: Types from the narrowest to the widest.
TYPES = ["boolean", "bigint", "double", "string"]


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """`file_id` (the path) and `content` of every CSV file under a path."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true").load(path)
    return files.select(F.col("path").alias("file_id"), F.make_valid_utf8(F.col("content").cast("string")).alias("content"))


def _typed(value: Column, kind: str) -> Column:
    """A text as a value of a type, null where it is none of that type; outer white space doesn't count."""
    text = strip(value)
    if kind == "boolean":
        return F.when(F.lower(text).isin("true", "false"), F.lower(text) == "true")
    if kind == "bigint":
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    return parse_number(text) if kind == "double" else value


def table_rows(parsed: DataFrame) -> DataFrame:
    """(file_id, header, row_number, fields) of every line that fits its header, missing values as null."""
    rows = parsed.select("file_id", "header", F.explode_outer("rows").alias("r")).where("r is not null and size(r.fields) <= size(header)")
    fields = F.transform("header", lambda _, i: F.get(F.col("r.fields"), i))
    values = F.transform(fields, lambda x: F.when(~x.isin(*CT.NULL_TOKENS), x))
    return rows.select("file_id", "header", F.col("r.row_number").alias("row_number"), values.alias("fields"))


def describe_tables(files: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per column of every table: names, type, and counts over all its files.

    `files` has (file_id, header), `rows` is as from :func:`table_rows`. The type
    is the first of TYPES that every value has; a column without a value is double.
    """
    cells = rows.select("header", F.posexplode("fields").alias("i", "value"))
    fits = [F.bool_and(_typed(F.col("value"), kind).isNotNull()).alias(kind) for kind in TYPES[:-1]]
    # A null never narrows a type.
    narrowed = cells.groupBy("header", "i", F.col("value").isNull().alias("missing")).agg(F.count("*").alias("n"), *fits)
    known = [F.bool_and(F.when(~F.col("missing"), F.col(kind))).alias(kind) for kind in TYPES[:-1]]
    counts = narrowed.groupBy("header", "i").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("null_count"), *known
    )
    tables = files.groupBy("header").agg(F.count("*").alias("file_count"))
    columns = tables.select("header", "file_count", F.posexplode("header").alias("i", "column_name"))
    kind = F.when(F.coalesce("row_count", F.lit(0)) == F.coalesce("null_count", F.lit(0)), "double").otherwise("string")
    for name in reversed(TYPES[:-1]):
        kind = F.when(F.col(name), name).otherwise(kind)
    return columns.join(counts, ["header", "i"], "left").select(
        F.col("header").alias("names"),
        F.array_join("header", ",").alias("header"),
        (F.col("i") + 1).alias("position"),
        "column_name",
        kind.alias("data_type"),
        "file_count",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("null_count", F.lit(0)).alias("null_count"),
    )


def _stored_names(names: list[str]) -> list[str]:
    """Names that one table can hold: none empty, none equal but for case, none of the two columns that say where a row is from."""
    stored: list[str] = []
    taken = {"file_id", "row_number"}
    for position, name in enumerate(names, start=1):
        name = name or f"column_{position}"
        stored.append(name if name.lower() not in taken else f"{name}_{position}")
        taken.add(stored[-1].lower())
    return stored


def load_csv_tables(files: DataFrame, out: str) -> DataFrame:
    """Load CSV files (file_id, content) into one typed table per header and describe the tables' columns.

    Writes under `out`: `files` (each file's header), `rows` (the texts of all tables, by table), `tables/<name>`
    (a typed table each, with `file_id` and `row_number`), `quarantine` (lines with
    more fields than their header) and `columns`, which is returned. A file without
    a line belongs to no table; one with a header alone has a table without rows.
    """
    spark = files.sparkSession
    parsed = CT.parse_uploads(files)
    CT.quarantine(parsed).write.parquet(f"{out}/quarantine")
    # Read back before it is filtered: a filter on parsed names would move below the parser and repeat it.
    parsed.select("file_id", "header").write.parquet(f"{out}/files")
    headers = spark.read.schema("file_id string, header array<string>").parquet(f"{out}/files").where("header is not null")
    name = F.md5(F.to_json("header").cast("binary")).alias("table")
    table_rows(parsed).select("*", name).write.partitionBy("table").parquet(f"{out}/rows")
    rows = spark.read.schema("file_id string, header array<string>, row_number bigint, fields array<string>, table string").parquet(f"{out}/rows")
    described = describe_tables(headers, rows).select("*", F.md5(F.to_json("names").cast("binary")).alias("table"))
    described.write.parquet(f"{out}/columns")
    columns = spark.read.schema(described.schema).parquet(f"{out}/columns")

    def write_table(table) -> None:
        kinds = [kind for _, kind in sorted(zip(table.positions, table.kinds, strict=True))]
        values = [_typed(F.col("fields")[i], kind).alias(stored) for i, (kind, stored) in enumerate(zip(kinds, _stored_names(table.names), strict=True))]
        rows.where(F.col("table") == table.table).select("file_id", "row_number", *values).write.parquet(f"{out}/tables/{table.table}")

    # One small row for each header; the data itself is read by the jobs that these start.
    tables = columns.groupBy("table", "names").agg(F.collect_list("position").alias("positions"), F.collect_list("data_type").alias("kinds")).collect()
    with ThreadPoolExecutor(8) as several:
        list(several.map(write_table, tables))
    return columns.drop("names", "table")
