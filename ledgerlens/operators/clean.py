"""Cleaning: missing values, outliers, date coercion and blank rows.

Fill values and fences are whole-table statistics of bounded size (one
value per column); they are computed by a distributed aggregation and
attached as a one-row broadcast, never by gathering rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.expressions import parse_date


def _q(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def drop_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of `columns` (all columns by default)."""
    return df.na.drop(how="any", subset=columns)


def fill_mean(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fill nulls in numeric columns with the column mean; results are double."""
    columns = columns if columns is not None else numeric_columns(df)
    if not columns:
        return df
    means = df.agg(*[F.avg(_q(c)).alias(f"_mean_{i}") for i, c in enumerate(columns)])
    joined = df.crossJoin(F.broadcast(means))
    idx = {c: i for i, c in enumerate(columns)}
    return joined.select(
        *[
            F.coalesce(_q(c).cast("double"), F.col(f"_mean_{idx[c]}")).alias(c) if c in idx else _q(c)
            for c in df.columns
        ]
    )


def column_modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with the most frequent non-null value of each column.

    Ties go to the smallest value in code-point order. Values are counted
    with a distributed group-by on (column, value); only the per-column
    winners (one row per column) reach the final aggregate.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("k"), _q(c).cast("string").alias("v")) for i, c in enumerate(columns)])
        ).alias("cell")
    ).select("cell.k", "cell.v")
    counts = stacked.filter(F.col("v").isNotNull()).groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("k").agg(F.min_by("v", F.struct((-F.col("n")).alias("neg"), F.col("v"))).alias("mode"))
    return best.agg(
        *[F.max(F.when(F.col("k") == i, F.col("mode"))).alias(f"_mode_{i}") for i in range(len(columns))]
    )


def fill_mode(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fill nulls in text columns with the column's most frequent value."""
    columns = columns if columns is not None else text_columns(df)
    if not columns:
        return df
    modes = column_modes(df, columns)
    idx = {c: i for i, c in enumerate(columns)}
    joined = df.crossJoin(F.broadcast(modes))
    return joined.select(
        *[F.coalesce(_q(c), F.col(f"_mode_{idx[c]}")).alias(c) if c in idx else _q(c) for c in df.columns]
    )


def iqr_bounds(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    """The inclusive 1.5 IQR fences of a column's non-null values.

    Quartiles come from distributed selection; only bounded values reach
    the driver, whatever the table size.
    """
    from ledgerlens.operators.quantiles import exact_quantiles

    q25, q75 = exact_quantiles(df, _q(column), [0.25, 0.75])
    if q25 is None:
        return None, None
    iqr = q75 - q25
    return q25 - 1.5 * iqr, q75 + 1.5 * iqr


def remove_outliers(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows within the 1.5 IQR fences, column by column.

    Each column's quartiles are recomputed on the rows that survived the
    previous columns; rows with a null in the column are removed as well.
    The fences are found on a cached narrow frame of the numeric columns
    and travel to the final filter as literals, so the plan stays flat.
    """
    from pyspark import StorageLevel

    columns = columns if columns is not None else numeric_columns(df)
    narrow = df.select(*[_q(c).cast("double").alias(f"_v{i}") for i, c in enumerate(columns)]).persist(StorageLevel.MEMORY_AND_DISK)
    fences: list[tuple[float, float] | None] = []
    try:
        survivors = narrow
        for i, _c in enumerate(columns):
            lo, hi = iqr_bounds(survivors, f"_v{i}")
            fences.append(None if lo is None else (lo, hi))
            keep = F.lit(False) if lo is None else F.col(f"_v{i}").between(F.lit(lo), F.lit(hi))
            survivors = survivors.filter(keep)
    finally:
        narrow.unpersist()
    for c, fence in zip(columns, fences):
        df = df.filter(F.lit(False) if fence is None else _q(c).cast("double").between(F.lit(fence[0]), F.lit(fence[1])))
    return df


def coerce_dates(df: DataFrame, columns: list[str], iso_text: bool = False) -> DataFrame:
    """Parse the listed text columns into dates; unparseable values become null.

    `iso_text` reads `yyyy-MM-dd` text (normalized dates) with a plain cast.
    """
    present = set(c for c in columns if c in df.columns)

    def conv(c):
        return _q(c).try_cast("date") if iso_text else parse_date(_q(c))

    return df.select(*[conv(c).alias(c) if c in present else _q(c) for c in df.columns])


def clean(
    df: DataFrame,
    missing_values: str = "drop",
    outliers: str = "keep",
    date_columns: list[str] | None = None,
    iso_dates: bool = False,
) -> DataFrame:
    """Default cleaning, in order: missing values, outliers, date coercion."""
    if missing_values == "drop":
        df = drop_missing(df)
    elif missing_values == "fill_mean":
        df = fill_mean(df)
    elif missing_values == "fill_mode":
        df = fill_mode(df)
    elif missing_values != "keep":
        raise ValueError(f"unknown missing_values rule {missing_values!r}")
    if outliers == "remove":
        df = remove_outliers(df)
    elif outliers != "keep":
        raise ValueError(f"unknown outliers rule {outliers!r}")
    if date_columns:
        df = coerce_dates(df, date_columns, iso_dates)
    return df


def drop_blank_rows(cells: DataFrame, row_key: list[str], value: str = "value") -> DataFrame:
    """Rows of a long (row, column, value) table with at least one non-empty cell.

    `cell_count` counts the cells that are neither null nor empty; white
    space alone counts as content.
    """
    v = F.col(value)
    return (
        cells.groupBy(*row_key)
        .agg(F.count_if(v.isNotNull() & (v != "")).cast("int").alias("cell_count"))
        .filter(F.col("cell_count") > 0)
    )
