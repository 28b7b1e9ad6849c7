"""Per-upload column profiles, type inference, quality checks and suggestions.

Profiles are long tables: one row per (upload, column). They are built
from a single distributed pass: the table is unpivoted into
(upload, column, value) cells, repeated cells are combined map-side into
(upload, column, value, n), and every per-value test (number, date, money
look) is evaluated once per distinct value rather than once per row. The
number of Spark jobs does not grow with the number of columns, and a hot
upload is spread over many tasks because cells are keyed by value too.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import expressions as X
from ledgerlens.functions.roles import (
    ROLE_PATTERNS,
    currency_name_col,
    currency_value_col,
    role_col,
)
from ledgerlens.operators.quantiles import group_quantiles

# Distinct non-null values at or below which a text column is categorical.
CATEGORICAL_LIMIT = 50
#: Kinds of storage that settle a column's type without a look at its values.
TYPED_KINDS = ("boolean", "numeric", "timestamp")
#: Size of the sketches that tell such columns from others: 2 ** 7 hashes.
SKETCH_BITS = 7


def _q(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _kind(dt: T.DataType) -> str:
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, T.NumericType):
        return "numeric"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "timestamp"
    if isinstance(dt, T.StringType):
        return "string"
    return "other"


def profiled_columns(df: DataFrame, key: str) -> list[tuple[int, str, str]]:
    """(position, name, storage kind) of every column other than the upload key."""
    cols = [f for f in df.schema.fields if f.name != key]
    return [(i + 1, f.name, _kind(f.dataType)) for i, f in enumerate(cols)]


def column_catalog(df: DataFrame, key: str) -> DataFrame:
    """A tiny table of (column_name, position, kind) for the profiled columns."""
    spark = df.sparkSession
    rows = [(n, p, k) for p, n, k in profiled_columns(df, key)]
    return spark.createDataFrame(rows, "column_name string, position int, kind string")


def cells(df: DataFrame, key: str = "file_id", with_kind: bool = False, keep: dict[str, Column] | None = None) -> DataFrame:
    """Unpivot into (key, column_name, value) with values as text.

    `with_kind` adds the column's storage kind (numeric, string, ...) and `keep`
    more values of the row. Each column is read by tasks of its own, so a task
    sorts or combines one column of its part of the table, never all at once.
    """

    def column(name: str, kind: str) -> DataFrame:
        more = {"column_name": F.lit(name), "value": _q(name).cast("string"), **({"kind": F.lit(kind)} if with_kind else {}), **(keep or {})}
        return df.select(_q(key).alias(key), *[c.alias(n) for n, c in more.items()])

    return reduce(DataFrame.unionAll, [column(n, k) for _, n, k in profiled_columns(df, key)])


def value_counts(df: DataFrame, key: str = "file_id") -> DataFrame:
    """(key, column_name, kind, value, n): each distinct cell value with its count."""
    return cells(df, key, with_kind=True).groupBy(key, "column_name", "kind", "value").agg(F.count(F.lit(1)).alias("n"))


def untyped_value_counts(df: DataFrame, key: str = "file_id") -> DataFrame:
    """As `value_counts`, but columns of `TYPED_KINDS` have an empty text for every value; one scan counts them all."""
    typed = [(n, k) for _, n, k in profiled_columns(df, key) if k in TYPED_KINDS]
    if not typed:
        return value_counts(df, key)
    counts = df.groupBy(_q(key).alias(key)).agg(F.count("*").alias("_rows"), *[F.count(_q(n)).alias(f"_{i}") for i, (n, _) in enumerate(typed)])

    def row(name: str, kind: str, value: str | None, n: Column) -> Column:
        return F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("kind"), F.lit(value).cast("string").alias("value"), n.alias("n"))

    found = [row(n, k, "", F.col(f"_{i}")) for i, (n, k) in enumerate(typed)]
    missing = [row(n, k, None, F.col("_rows") - F.col(f"_{i}")) for i, (n, k) in enumerate(typed)]
    known = counts.select(key, F.inline(F.array(*found, *missing))).where("n > 0")
    others = df.select(*[_q(c) for c in df.columns if c not in dict(typed)])
    return known if others.columns == [key] else known.unionByName(value_counts(others, key))


def few_distinct(value: Column) -> Column:
    """Aggregate: the number of distinct non-null values while there are few, else some number above `CATEGORICAL_LIMIT`.

    The theta sketch holds up to `2 ** SKETCH_BITS` hashes and counts exactly until
    it is full; from then on its estimate is at least the number of hashes held.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS))


def column_stats(df: DataFrame, key: str = "file_id", vc: DataFrame | None = None, distinct: bool | str = True) -> DataFrame:
    """Per (key, column): totals, distinct and null counts and value tests.

    Exact distinct counts need a shuffle of every distinct value. With `distinct`
    "untyped" only columns have them whose type does not follow from how they are
    stored, which is all that type inference needs; others have null. With `distinct`
    "few" they are exact up to `CATEGORICAL_LIMIT` and say above it only that there
    are more; without `distinct` they are null. In these two cases one small partial
    result for each (key, column) and task is shuffled.

    Columns: total_rows, total_columns, distinct_count, null_count,
    null_percentage, non_null, all_number, all_date, any_currency, kind,
    position.
    """
    if vc is None:
        if distinct == "untyped":
            vc = untyped_value_counts(df, key)
        else:
            vc = value_counts(df, key) if distinct is True else cells(df, key, with_kind=True).withColumn("n", F.lit(1))
    ncols = len(profiled_columns(df, key))
    v, s = F.col("value"), F.col("_stripped")
    number = {True: F.count(v), "untyped": F.count(v), "few": few_distinct(v), False: F.lit(None)}[distinct]
    # Value tests matter for text columns only: numbers and timestamps are
    # classified by their type, and their text never looks like money.
    text = v.isNotNull() & (F.col("kind") == "string")
    stats = vc.withColumn("_stripped", X.strip(v)).groupBy(key, "column_name").agg(
        F.sum("n").alias("total_rows"),
        number.alias("distinct_count"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.bool_and(F.when(text, s.rlike(X.NUMBER_PATTERN))).alias("all_number"),
        F.bool_and(F.when(text, X.parse_timestamp(s, stripped=True).isNotNull())).alias("all_date"),
        F.bool_or(F.when(text, currency_value_col(v))).alias("any_currency"),
    )
    catalog = F.broadcast(column_catalog(df, key))
    return stats.join(catalog, "column_name").select(
        key,
        "column_name",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.lit(ncols).cast("int").alias("total_columns"),
        (F.when(~F.col("kind").isin(*TYPED_KINDS), F.col("distinct_count")) if distinct == "untyped" else F.col("distinct_count"))
        .cast("bigint")
        .alias("distinct_count"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.round(F.col("null_count") * F.lit(100.0) / F.col("total_rows"), 2).alias("null_percentage"),
        (F.col("total_rows") - F.col("null_count")).alias("non_null"),
        F.coalesce(F.col("all_number"), F.lit(False)).alias("all_number"),
        F.coalesce(F.col("all_date"), F.lit(False)).alias("all_date"),
        F.coalesce(F.col("any_currency"), F.lit(False)).alias("any_currency"),
        "kind",
        "position",
    )


PROFILE_COLUMNS = ["total_rows", "total_columns", "distinct_count", "null_count", "null_percentage"]


def profile_columns(df: DataFrame, key: str = "file_id", stats: DataFrame | None = None) -> DataFrame:
    """Row and column totals and distinct/null figures per (upload, column)."""
    stats = stats if stats is not None else column_stats(df, key)
    return stats.select(key, "column_name", *PROFILE_COLUMNS)


def profile_columns_approx(df: DataFrame, key: str = "file_id", rsd: float = 0.01) -> DataFrame:
    """As :func:`profile_columns`, with distinct counts by HyperLogLog sketches.

    One aggregation over the cells with no value-level shuffle. A sketch lists the
    hashes of few values and grows to its full size only with many, so small uploads
    take no more room than their values. `rsd` is the relative standard deviation.
    """
    ncols = len(profiled_columns(df, key))
    v = F.col("value")
    agg = cells(df, key).groupBy(key, "column_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(v, math.ceil(2 * math.log2(1.04 / rsd)))).alias("distinct_count"),
        F.count_if(v.isNull()).alias("null_count"),
    )
    return agg.select(
        key,
        "column_name",
        F.col("total_rows").cast("bigint"),
        F.lit(ncols).cast("int").alias("total_columns"),
        F.col("distinct_count").cast("bigint"),
        F.col("null_count").cast("bigint"),
        F.round(F.col("null_count") * F.lit(100.0) / F.col("total_rows"), 2).alias("null_percentage"),
    )


def sample_values(df: DataFrame, order_by: list[str], key: str = "file_id", n: int = 5) -> DataFrame:
    """The first `n` non-null values of each column of each upload, in row order.

    The rank filter is planned as a group limit before the shuffle, so at
    most `n` values per (upload, column) leave each input partition.
    """
    order = {f"_o{i}": _q(o) for i, o in enumerate(order_by)}
    w = Window.partitionBy(key, "column_name").orderBy(*order)
    return (
        cells(df, key, keep=order)
        .where("value is not null")
        .withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
        .select(key, "column_name", F.col("position").cast("int"), "value")
    )


def inferred_type_col() -> Column:
    """unknown, boolean, numeric, datetime, categorical or string; first test wins."""
    k = F.col("kind")
    return (
        F.when(F.col("non_null") == 0, F.lit("unknown"))
        .when(k == "boolean", F.lit("boolean"))
        .when((k == "numeric") | ((k == "string") & F.col("all_number")), F.lit("numeric"))
        .when((k == "timestamp") | ((k == "string") & F.col("all_date")), F.lit("datetime"))
        .when(F.col("distinct_count") <= CATEGORICAL_LIMIT, F.lit("categorical"))
        .otherwise(F.lit("string"))
    )


def infer_types(stats: DataFrame, key: str = "file_id") -> DataFrame:
    return stats.select(key, "column_name", inferred_type_col().alias("inferred_type"))


def detect_date_columns(stats: DataFrame, key: str = "file_id") -> DataFrame:
    k = F.col("kind")
    cond = (F.col("non_null") > 0) & ((k == "timestamp") | ((k == "string") & F.col("all_date")))
    return stats.filter(cond).select(key, "column_name")


def detect_numeric_columns(stats: DataFrame, key: str = "file_id") -> DataFrame:
    k = F.col("kind")
    cond = (F.col("non_null") > 0) & ((k == "numeric") | ((k == "string") & F.col("all_number")))
    return stats.filter(cond).select(key, "column_name", (k == "string").alias("is_text"))


def detect_currency_columns(stats: DataFrame, key: str = "file_id") -> DataFrame:
    by_name = currency_name_col(F.col("column_name"))
    reason = F.when(by_name, F.lit("name")).when(F.col("any_currency"), F.lit("value"))
    return stats.select(key, "column_name", reason.alias("reason")).filter(F.col("reason").isNotNull())


def sparse_columns(stats: DataFrame, key: str = "file_id", threshold: float = 50.0) -> DataFrame:
    """Columns whose null share is strictly above `threshold` percent."""
    share = F.col("null_count") * F.lit(100.0) / F.col("total_rows")
    return stats.filter(share > F.lit(threshold)).select(key, "column_name", F.round(share, 2).alias("null_percentage"))


def numeric_text_columns(stats: DataFrame, key: str = "file_id") -> DataFrame:
    cond = (F.col("kind") == "string") & (F.col("non_null") > 0) & F.col("all_number")
    return stats.filter(cond).select(key, "column_name", F.lit("Object column contains numeric data").alias("issue"))


def duplicate_rows(df: DataFrame, key: str = "file_id") -> DataFrame:
    """Rows minus distinct rows per upload, all columns compared, nulls equal.

    Within an upload, rows are compared by 128 bits of hashes of all their values, so
    a shuffled row takes the same little room however many and long its columns are.
    """
    # Hashes pass over nulls, so which columns are null is hashed too.
    values = [v for c in df.columns for v in (_q(c), _q(c).isNull())]
    hashes = [F.xxhash64(F.lit(seed), *values).alias(f"_hash{seed}") for seed in (0, 1)]
    groups = df.select(_q(key).alias(key), *hashes).groupBy(key, "_hash0", "_hash1").agg(F.count(F.lit(1)).alias("_n"))
    return groups.groupBy(key).agg(F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_rows"))


def outlier_counts(df: DataFrame, key: str = "file_id") -> DataFrame:
    """Per (upload, numeric column): values strictly outside the 1.5 IQR fences.

    Quartiles are exact and found without gathering an upload's values in one task.
    """
    numeric = [n for _, n, k in profiled_columns(df, key) if k == "numeric"]
    if not numeric:
        return df.sparkSession.createDataFrame([], f"{key} string, column_name string, outliers bigint")
    columns = [df.select(_q(key).alias(key), F.lit(n).alias("column_name"), _q(n).cast("double").alias("x")) for n in numeric]
    values = reduce(DataFrame.unionAll, columns).where("x is not null")
    reach = F.lit(1.5) * (F.col("q75") - F.col("q25"))
    fences = group_quantiles(values, [key, "column_name"], "x", {"q25": 0.25, "q75": 0.75}).select(
        F.col(key).alias("_key"), F.col("column_name").alias("_column"), (F.col("q25") - reach).alias("lo"), (F.col("q75") + reach).alias("hi")
    )
    own = F.col(key).eqNullSafe(F.col("_key")) & (F.col("column_name") == F.col("_column"))
    out = values.join(fences, own & ((F.col("x") < F.col("lo")) | (F.col("x") > F.col("hi"))))
    return out.groupBy(key, "column_name").agg(F.count("*").alias("outliers"))


def quality_report(df: DataFrame, key: str = "file_id", stats: DataFrame | None = None) -> DataFrame:
    """One row per issue: sparse columns, repeated rows, numeric text, outliers."""
    stats = stats if stats is not None else column_stats(df, key, distinct=False)
    sparse = sparse_columns(stats, key).select(key, F.lit("sparse_column").alias("issue"), "column_name", F.col("null_percentage").alias("value"))
    dups = duplicate_rows(df, key).filter(F.col("duplicate_rows") > 0).select(
        key, F.lit("duplicate_rows").alias("issue"), F.lit(None).cast("string").alias("column_name"), F.col("duplicate_rows").cast("double").alias("value")
    )
    numtext = numeric_text_columns(stats, key).select(key, F.lit("numeric_text").alias("issue"), "column_name", F.lit(None).cast("double").alias("value"))
    outl = outlier_counts(df, key).select(key, F.lit("outliers").alias("issue"), "column_name", F.col("outliers").cast("double").alias("value"))
    return sparse.unionByName(dups).unionByName(numtext).unionByName(outl)


def detect_roles(columns: DataFrame) -> DataFrame:
    """Add `role` to a table of column names (column `column_name`)."""
    return columns.select("column_name", role_col(F.col("column_name")).alias("role"))


def suggest_normalizations(stats: DataFrame, key: str = "file_id") -> DataFrame:
    """Suggested steps per (upload, column) from its name, type and money look."""
    name = F.col("column_name")
    t = inferred_type_col()
    snake = F.when(name.rlike("[A-Z]") & (name != F.upper(name)), F.struct(F.lit("convert_to_snake_case").alias("s"), F.lit(None).cast("string").alias("p")))
    date = F.when(t == "datetime", F.struct(F.lit("date_format").alias("s"), F.lit("high").alias("p")))
    money = F.when(
        (t == "numeric") | currency_name_col(name) | F.col("any_currency"),
        F.struct(F.lit("currency_cleanup").alias("s"), F.lit("medium").alias("p")),
    )
    return stats.select(key, "column_name", F.explode(F.array_compact(F.array(snake, date, money))).alias("x")).select(
        key, "column_name", F.col("x.s").alias("suggestion"), F.col("x.p").alias("priority")
    )


def _typed(stats: DataFrame, key: str) -> DataFrame:
    return stats.select(key, "column_name", "position", inferred_type_col().alias("t"), role_col(F.col("column_name")).alias("role"))


def _first(t: str, typed_col: str = "t") -> Column:
    return F.min_by(F.col("column_name"), F.when(F.col(typed_col) == t, F.col("position")))


def suggest_aggregations(stats: DataFrame, key: str = "file_id") -> DataFrame:
    """group_by, time_series, summary_stats and transaction_summary suggestions per upload."""
    typed = _typed(stats, key)
    per = typed.groupBy(key).agg(
        _first("categorical").alias("cat"),
        _first("numeric").alias("num"),
        _first("datetime").alias("dt"),
        F.count_if(F.col("t") == "numeric").alias("n_num"),
        F.bool_or(F.col("role").isNotNull()).alias("any_role"),
    )
    none = F.lit(None).cast("string")
    opts = F.array(
        F.when(F.col("cat").isNotNull() & F.col("num").isNotNull(), F.struct(F.lit("group_by").alias("s"), F.col("cat").alias("g"), F.col("num").alias("v"))),
        F.when(F.col("dt").isNotNull() & F.col("num").isNotNull(), F.struct(F.lit("time_series").alias("s"), F.col("dt").alias("g"), F.col("num").alias("v"))),
        F.when(F.col("n_num") >= 2, F.struct(F.lit("summary_stats").alias("s"), none.alias("g"), none.alias("v"))),
        F.when(F.col("any_role"), F.struct(F.lit("transaction_summary").alias("s"), none.alias("g"), none.alias("v"))),
    )
    return per.select(key, F.explode(F.array_compact(opts)).alias("x")).select(
        key, F.col("x.s").alias("suggestion"), F.col("x.g").alias("group_column"), F.col("x.v").alias("value_column")
    )


def suggest_charts(stats: DataFrame, key: str = "file_id") -> DataFrame:
    """line (first datetime over first numeric) and bar (first categorical) charts."""
    typed = _typed(stats, key)
    per = typed.groupBy(key).agg(
        _first("categorical").alias("cat"), _first("numeric").alias("num"), _first("datetime").alias("dt")
    )
    opts = F.array(
        F.when(F.col("dt").isNotNull() & F.col("num").isNotNull(), F.struct(F.lit("line").alias("c"), F.col("dt").alias("x"), F.col("num").alias("y"))),
        F.when(F.col("cat").isNotNull() & F.col("num").isNotNull(), F.struct(F.lit("bar").alias("c"), F.col("cat").alias("x"), F.col("num").alias("y"))),
    )
    return per.select(key, F.explode(F.array_compact(opts)).alias("o")).select(
        key, F.col("o.c").alias("chart"), F.col("o.x").alias("x_column"), F.col("o.y").alias("y_column")
    )


__all__ = [
    "ROLE_PATTERNS",
    "cells",
    "value_counts",
    "column_stats",
    "profile_columns",
    "profile_columns_approx",
    "sample_values",
    "infer_types",
    "detect_date_columns",
    "detect_numeric_columns",
    "detect_currency_columns",
    "sparse_columns",
    "numeric_text_columns",
    "duplicate_rows",
    "outlier_counts",
    "quality_report",
    "detect_roles",
    "suggest_normalizations",
    "suggest_aggregations",
    "suggest_charts",
]
