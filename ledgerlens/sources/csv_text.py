"""Parsing CSV uploads kept as raw text, one upload per row.

Each upload's text is split, filtered and tokenized inside its own row
with higher-order functions (`filter`, `aggregate`, `transform`) and Java
regular expressions, so parsing is a narrow, code-generated projection
with no shuffle and no Python; the cells are then exploded into a long
(file, row, column, value) table.

Quoting follows CSV: a field wrapped in double quotes may hold the
delimiter, and a doubled quote inside it stands for one quote.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import strip

# Candidate delimiters, in tie-breaking order.
DELIMITERS = [",", "\t", "|", ";"]

# Field texts read as missing values.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

BOM = "﻿"


def _field_pattern(delim: str) -> str:
    """One field after its delimiter: quoted (with any text up to the next delimiter, or never closed), unquoted, or empty."""
    d = re.escape(delim) if delim != "\t" else "\\t"
    return f'{d}("[^"]*+(?:""[^"]*+)*+(?:"[^{d}]*+|$)|[^{d}"][^{d}]*+|)'


def split_fields(line: Column, delim: str) -> Column:
    """Raw field texts (quotes still on) of a line under one delimiter."""
    return F.regexp_extract_all(F.concat(F.lit(delim), line), F.lit(_field_pattern(delim)), 1)


def unquote(field: Column) -> Column:
    """Remove a field's outer quotes and undouble the quotes inside; text after the closing quote stays as it is."""
    form = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'
    inner = F.replace(F.regexp_extract(field, form, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, form, 2))).otherwise(field)


def kept_lines(content: Column) -> Column:
    """Non-blank lines of a text, without a leading byte-order mark."""
    text = F.regexp_replace(content, f"^{BOM}", "")
    lines = F.split(text, r"\r?\n", -1)
    return F.filter(lines, lambda x: strip(x) != "")


def _count(line: Column, delim: str) -> Column:
    return F.size(split_fields(line, delim))


def _matches_header(d: str, hc: Column):
    def step(acc, x):
        return acc + F.when(_count(x, d) == hc, 1).otherwise(0)

    return step


def _with_lines(uploads: DataFrame) -> DataFrame:
    """(file_id, _lines, _h0.._h3): kept lines and the header's field count per candidate.

    Later projections refer to these as columns more than once, so the
    optimizer keeps them computed once per upload instead of inlining the
    whole-text split into per-line expressions.
    """
    staged = uploads.select("file_id", kept_lines(F.col("content")).alias("_lines"))
    header = F.try_element_at(F.col("_lines"), F.lit(1))
    return staged.select("file_id", "_lines", *[_count(header, d).alias(f"_h{i}") for i, d in enumerate(DELIMITERS)])


def _choose(staged: DataFrame) -> DataFrame:
    """Add `delimiter` and `field_count` to the output of :func:`_with_lines`.

    A delimiter qualifies when it splits the header into more than one
    field; the winner gives the most data lines with the header's field
    count, ties going to the earlier candidate. Null when none qualifies.
    """
    data = F.slice(F.col("_lines"), 2, F.greatest(F.size("_lines"), F.lit(1)))
    scored = staged.select(
        "*", *[F.aggregate(data, F.lit(0), _matches_header(d, F.col(f"_h{i}"))).alias(f"_s{i}") for i, d in enumerate(DELIMITERS)]
    )
    cands = [
        F.when(F.col(f"_h{i}") > 1, F.struct((-F.col(f"_s{i}")).alias("neg"), F.lit(i).alias("i"), F.lit(d).alias("d"), F.col(f"_h{i}").alias("hc")))
        for i, d in enumerate(DELIMITERS)
    ]
    best = F.array_min(F.array_compact(F.array(*cands)))
    return scored.select("file_id", "_lines", best["d"].alias("delimiter"), best["hc"].cast("int").alias("field_count"))


def detect_csv_delimiter(uploads: DataFrame) -> DataFrame:
    """(file_id, delimiter, field_count) for each upload's text."""
    return _choose(_with_lines(uploads)).select("file_id", "delimiter", "field_count")


def _tokenize(line: Column, delim: Column) -> Column:
    out = None
    for d in DELIMITERS:
        branch = F.transform(split_fields(line, d), unquote)
        out = F.when(delim == d, branch) if out is None else out.when(delim == d, branch)
    return out


def _distinct_names(header: Column) -> Column:
    """Number repeated names (`k`, `k.1`, `k.2`), passing over numbers that the header itself uses."""

    def step(done, name):
        numbered = F.transform(F.sequence(F.lit(1), F.size(header)), lambda n: F.concat(name, F.lit("."), n.cast("string")))
        free = F.filter(numbered, lambda x: ~F.array_contains(done, x) & ~F.array_contains(header, x))
        return F.concat(done, F.array(F.when(F.array_contains(done, name), F.get(free, F.lit(0))).otherwise(name)))

    renamed = F.aggregate(header, F.array().cast("array<string>"), step)
    return F.when(F.size(F.array_distinct(header)) < F.size(header), renamed).otherwise(header)


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Per upload: delimiter, header names and tokenized data lines.

    Columns: file_id, delimiter, header (array), rows (array of
    struct<row_number, fields, line>). Everything happens inside the
    upload's row (an upload is at most one admitted file), so no shuffle
    is needed. An upload whose header no candidate splits has one column and
    is read with a comma; repeated names are numbered. Uploads without a line
    have null header and rows.
    """
    chosen = _choose(_with_lines(uploads)).withColumn("delimiter", F.coalesce("delimiter", F.when(F.size("_lines") > 0, F.lit(","))))
    header = _distinct_names(_tokenize(F.try_element_at(F.col("_lines"), F.lit(1)), F.col("delimiter")))
    data = F.slice(F.col("_lines"), 2, F.greatest(F.size("_lines"), F.lit(1)))
    rows = F.transform(
        data,
        lambda x, i: F.struct((i + 1).cast("bigint").alias("row_number"), _tokenize(x, F.col("delimiter")).alias("fields"), x.alias("line")),
    )
    return chosen.select("file_id", "delimiter", header.alias("header"), rows.alias("rows"))


def _exploded_rows(parsed: DataFrame) -> DataFrame:
    # explode_outer keeps the optimizer from inferring a non-empty-array
    # filter and pushing it (with the whole tokenizer inlined) below the
    # per-upload projections; empty results are dropped above the generator.
    rows = parsed.select("file_id", "header", F.explode_outer("rows").alias("r"))
    return rows.filter(F.col("r").isNotNull())


def cells(parsed: DataFrame) -> DataFrame:
    """One row per (file, data line, header column); null tokens become null.

    Lines with more fields than the header are left out (see
    :func:`quarantine`); missing trailing fields are null.
    """
    rows = _exploded_rows(parsed).filter(F.size("r.fields") <= F.size("header"))
    cols = rows.select(
        "file_id",
        F.col("r.row_number").alias("row_number"),
        F.posexplode_outer("header").alias("pos", "column_name"),
        F.col("r.fields").alias("fields"),
    ).filter(F.col("pos").isNotNull())
    raw = F.try_element_at(F.col("fields"), F.col("pos") + 1)
    value = F.when(~raw.isin(*NULL_TOKENS), raw)
    return cols.select("file_id", "row_number", "column_name", value.alias("value"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Data lines with more fields than the header, with their text."""
    return _exploded_rows(parsed).filter(F.size("r.fields") > F.size("header")).select(
        "file_id", F.col("r.row_number").alias("row_number"), F.col("r.line").alias("line")
    )


def header_names(parsed: DataFrame) -> DataFrame:
    """(file_id, position, column_name) of each parsed upload's header."""
    out = parsed.select("file_id", F.posexplode_outer("header").alias("position", "column_name"))
    return out.filter(F.col("position").isNotNull())
