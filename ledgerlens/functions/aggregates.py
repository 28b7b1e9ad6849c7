"""Aggregate functions by name and calendar period labels.

All twelve aggregate names are available everywhere (group-by, pivots,
resampling, rules). Every function is a Spark aggregate with a partial
(map-side) phase, so a hot key is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The aggregate function names understood by every aggregation operator.
AGG_FUNCTIONS = [
    "sum",
    "count",
    "mean",
    "average",
    "median",
    "min",
    "max",
    "std",
    "var",
    "first",
    "last",
    "unique_count",
]

# Value a time bucket without rows gets, per function (None stays null).
EMPTY_BUCKET = {"sum": 0, "count": 0, "unique_count": 0}


def agg_expr(fn: str, value: Column, order: Column | None = None, count_rows: bool = False) -> Column:
    """The aggregate `fn` over `value`.

    `first` and `last` take the value of the row with the smallest or
    largest `order` key, nulls included, so they need an explicit order.
    `count_rows` makes `count` count rows rather than non-null values.
    """
    if fn == "sum":
        return _sum(value)
    if fn in ("mean", "average"):
        return F.avg(value)
    if fn == "median":
        return F.median(value)
    if fn == "min":
        return F.min(value)
    if fn == "max":
        return F.max(value)
    if fn == "count":
        return F.count(F.lit(1)) if count_rows else F.count(value)
    if fn == "std":
        return F.stddev_samp(value)
    if fn == "var":
        return F.var_samp(value)
    if fn in ("first", "last"):
        if order is None:
            raise ValueError(f"{fn!r} needs an explicit row order")
        return F.min_by(value, order) if fn == "first" else F.max_by(value, order)
    if fn == "unique_count":
        return F.count_distinct(value)
    raise ValueError(f"unknown aggregate function {fn!r}; known: {', '.join(AGG_FUNCTIONS)}")


def _sum(value: Column) -> Column:
    """Sum that is 0, not null, over no values; integers stay integers."""
    return F.coalesce(F.sum(value), F.lit(0))


def check_functions(fns: list[str]) -> None:
    unknown = [f for f in fns if f not in AGG_FUNCTIONS]
    if unknown:
        raise ValueError(f"unknown aggregate function(s) {unknown}; known: {', '.join(AGG_FUNCTIONS)}")


# Frequency codes and the calendar bucket each one labels.
FREQUENCIES = ["D", "W", "M", "Q", "Y"]


def period_label(d: Column, frequency: str) -> Column:
    """Label of the calendar bucket holding date `d`.

    Days are labeled by themselves; weeks (Monday to Sunday) by their
    Sunday; months, quarters and years by their last day.
    """
    d = F.to_date(d)
    if frequency == "D":
        return d
    if frequency == "W":
        return F.date_add(d, F.lit(6) - F.weekday(d))
    if frequency == "M":
        return F.last_day(d)
    if frequency == "Q":
        return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))
    if frequency in ("Y", "A"):
        return F.make_date(F.year(d), F.lit(12), F.lit(31))
    raise ValueError(f"unsupported frequency {frequency!r}; use one of {FREQUENCIES}")


def period_start(d: Column, frequency: str) -> Column:
    d = F.to_date(d)
    if frequency == "D":
        return d
    if frequency == "W":
        return F.date_sub(d, F.weekday(d))
    if frequency == "M":
        return F.trunc(d, "month")
    if frequency == "Q":
        return F.trunc(d, "quarter")
    if frequency in ("Y", "A"):
        return F.trunc(d, "year")
    raise ValueError(f"unsupported frequency {frequency!r}; use one of {FREQUENCIES}")


def period_step(frequency: str) -> str:
    return {"D": "1 day", "W": "7 days", "M": "1 month", "Q": "3 months", "Y": "1 year", "A": "1 year"}[frequency]
