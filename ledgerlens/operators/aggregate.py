"""Aggregations: group-by, pivots, calendar resampling, summaries, presets.

Every operator is one lazy plan. Aggregates run with a partial phase before
the shuffle, so a hot key (one account holding a large share of rows) is
combined on the map side. Rows with a null group key are dropped, matching
the table-at-a-time semantics the operators describe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import aggregates as G
from ledgerlens.operators.quantiles import with_medians
from ledgerlens.session import ensure_checkpoint_dir

LEDGER_ORDER = ["file_id", "line_no", "loaded_at"]


def _q(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _order_key(order_by: list[str] | None) -> Column | None:
    if not order_by:
        return None
    return F.struct(*[_q(c) for c in order_by])


def _drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = _q(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond) if cond is not None else df


def grouped(df: DataFrame, keys: list[str], exprs: list[Column], having: Column | None = None) -> DataFrame:
    """`groupBy(keys).agg(exprs)` without the groups whose key has a null.

    Null keys are dropped after aggregating, through an aggregated flag. A
    filter on the keys before grouping would be pushed below the projection
    that derives them (dates parsed from text, say) and evaluate that
    derivation twice per row; the flag keeps it to once. `having` is an
    extra condition on the aggregated columns.
    """
    valid = None
    for k in keys:
        c = _q(k).isNotNull()
        valid = c if valid is None else valid & c
    agg = df.groupBy(*[_q(k) for k in keys]).agg(*exprs, F.bool_and(valid).alias("_keys_present"))
    cond = F.col("_keys_present") if having is None else F.col("_keys_present") & having
    return agg.filter(cond).drop("_keys_present")


def group_by(
    df: DataFrame,
    group_by: list[str],
    value_columns: list[str],
    aggregations: dict[str, str] | str = "sum",
    order_by: list[str] | None = None,
) -> DataFrame:
    """One aggregate per value column; the output keeps the column's name."""
    if isinstance(aggregations, str):
        aggregations = {c: aggregations for c in value_columns}
    chosen = {c: (c, aggregations.get(c, "sum")) for c in value_columns}
    return _aggregated(df, group_by, chosen, order_by)


def group_by_multi(
    df: DataFrame,
    group_by: list[str],
    aggregations: dict[str, list[str]],
    order_by: list[str] | None = None,
) -> DataFrame:
    """Several functions per column in one aggregation, named `<column>_<fn>`."""
    chosen = {f"{c}_{fn}": (c, fn) for c, fns in aggregations.items() for fn in ([fns] if isinstance(fns, str) else fns)}
    return _aggregated(df, group_by, chosen, order_by)


def _aggregated(df: DataFrame, keys: list[str], chosen: dict[str, tuple[str, str]], order_by: list[str] | None) -> DataFrame:
    """`keys` and each named (column, function); medians are found without gathering a group in one task."""
    G.check_functions([fn for _, fn in chosen.values()])
    order = _order_key(order_by)
    medians = {name: _q(c) for name, (c, fn) in chosen.items() if fn == "median"}
    others = [G.agg_expr(fn, _q(c), order).alias(name) for name, (c, fn) in chosen.items() if name not in medians]
    if not medians:
        return grouped(df, keys, others)
    ensure_checkpoint_dir(df.sparkSession)
    read = [c for c, fn in chosen.values() if fn == "median"]
    values = df.select(*[_q(c) for c in dict.fromkeys([*keys, *read])]).checkpoint()
    # The names of medians may be those of the columns they are taken of, so they are joined to other names.
    found = with_medians(grouped(df, keys, others), values, keys, {f"_median_{name}": c for name, c in medians.items()})
    return found.select(*[_q(k) for k in keys], *[_q(f"_median_{n}" if n in medians else n).alias(n) for n in chosen])


def fill_gaps(buckets: DataFrame, start: str, step: str, fill: dict[str, object]) -> DataFrame:
    """Add the missing buckets between the first and the last one.

    `buckets` has one row per bucket with its `start`; `step` is the interval from
    one start to the next. Added rows hold the values of `fill`, or null. Every
    row brings the empty buckets that follow it, so the rows behind the buckets
    are read once. One task orders the buckets, whose number follows the calendar
    and not the data.
    """
    after = F.lead(start).over(Window.partitionBy(F.lit(0)).orderBy(start)) - F.expr(f"INTERVAL {step}")
    last = F.coalesce(after, F.col(start)).cast(buckets.schema[start].dataType)
    spread = buckets.where(_q(start).isNotNull()).withColumn("_last", last)
    spread = spread.select("*", F.explode(F.sequence(_q(start), F.col("_last"), F.expr(f"INTERVAL {step}"))).alias("_start"))
    own = F.col("_start") == _q(start)
    values = [F.when(own, _q(c)).otherwise(F.lit(fill.get(c))).alias(c) for c in buckets.columns if c != start]
    return spread.select(F.col("_start").alias(start), *values)


def date_of(df: DataFrame, column: str, iso_text: bool = False) -> Column:
    """A date column from a date, timestamp or text column.

    `iso_text` says the text is already `yyyy-MM-dd` (as after
    normalization), read with a plain cast; other text goes through the
    multi-format date parser.
    """
    c = _q(column)
    if isinstance(df.schema[column].dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    if iso_text:
        return c.try_cast("date")
    from ledgerlens.functions.expressions import parse_date

    return parse_date(c)


def resample(
    df: DataFrame,
    date_column: str,
    value_column: str,
    frequency: str = "D",
    aggregation: str = "sum",
    additional_columns: list[str] | None = None,
    order_by: list[str] | None = None,
    iso_text: bool = False,
) -> DataFrame:
    """Aggregate per calendar bucket with every gap filled.

    Rows whose date does not parse are dropped. Buckets are labeled by their
    day, Sunday (weeks), or last day (months, quarters, years). Output
    columns are `<value>_<aggregation>`; empty buckets get 0 for sums and
    counts and null otherwise. Absent additional columns are skipped.
    """
    G.check_functions([aggregation])
    values = [value_column] + [c for c in (additional_columns or []) if c in df.columns and c != value_column]
    d = date_of(df, date_column, iso_text)
    label = date_column
    order = _order_key(order_by)
    dated = df.select(G.period_label(d, frequency).alias(label), *[_q(c) for c in values], *([order.alias("_order")] if order is not None else []))
    ord_col = F.col("_order") if order is not None else None
    if aggregation == "median":  # several passes: parse the dates only once
        ensure_checkpoint_dir(df.sparkSession)
        dated = dated.where(_q(label).isNotNull()).checkpoint()
        buckets = with_medians(dated.select(_q(label)).distinct(), dated, [label], {f"{c}_median": _q(c) for c in values})
    else:
        buckets = grouped(dated, [label], [G.agg_expr(aggregation, _q(c), ord_col).alias(f"{c}_{aggregation}") for c in values])
    starts = buckets.withColumn(label, G.period_start(_q(label), frequency))
    fill = {c: G.EMPTY_BUCKET.get(aggregation) for c in starts.columns if c != label}
    return fill_gaps(starts, label, G.period_step(frequency), fill).withColumn(label, G.period_label(_q(label), frequency))


def resample_instants(df: DataFrame, ts_column: str, minutes: int, values: dict[str, Column], fill: dict[str, object]) -> DataFrame:
    """Aggregates per `minutes` minutes of the day (a divisor of 60), labeled `bucket_start`, with every gap filled."""
    if minutes < 1 or 60 % minutes:
        raise ValueError(f"{minutes} minutes do not divide an hour")
    t = _q(ts_column)
    start = F.date_trunc("hour", t).cast("timestamp_ntz") + F.make_interval(mins=F.floor(F.minute(t) / minutes).cast("int") * minutes)
    buckets = df.where(t.isNotNull()).groupBy(start.alias("bucket_start")).agg(*[value.alias(name) for name, value in values.items()])
    return fill_gaps(buckets, "bucket_start", f"{minutes} minutes", fill)


def hourly_counts(df: DataFrame, ts_column: str, count_name: str) -> DataFrame:
    """Rows per hour, labeled by the hour's start, every hour between filled."""
    counts = resample_instants(df, ts_column, 60, {count_name: F.count("*")}, {count_name: 0})
    return counts.withColumnRenamed("bucket_start", "hour_start")


def pivot(
    df: DataFrame,
    index: list[str] | str,
    columns: list[str] | str | None,
    values: list[str] | str,
    aggfunc: str = "sum",
    fill_value=0,
    keys: list | None = None,
    max_keys: int = 10000,
    order_by: list[str] | None = None,
) -> DataFrame:
    """Cross-tab: one row per index key, one column per (value, pivot key).

    Cells are conditional aggregates in a single `groupBy(index).agg`, so
    the pivot costs one shuffle regardless of the number of keys. Pivot keys
    are passed when known; otherwise they are discovered with one small
    distinct query, refused above `max_keys`. Columns are `<value>_<key>`
    (keys of several pivot columns are joined with `_`). No pivot column
    means a plain group-by.
    """
    index = [index] if isinstance(index, str) else list(index)
    values = [values] if isinstance(values, str) else list(values)
    columns = [] if columns is None else ([columns] if isinstance(columns, str) else list(columns))
    G.check_functions([aggfunc])
    if not columns:
        return group_by(df, index, values, aggfunc, order_by)
    base = _drop_null_keys(df, columns)
    if aggfunc == "median":  # one row for each cell first, then each cell's only value
        base, aggfunc = group_by(base, [*index, *columns], values, "median").checkpoint(), "max"
    if keys is None:
        distinct = base.select(*[_q(c) for c in columns]).distinct().limit(max_keys + 1).collect()
        if len(distinct) > max_keys:
            raise ValueError(f"more than {max_keys} pivot keys; pass keys explicitly")
        keys = sorted(tuple(r) for r in distinct)
    keys = [k if isinstance(k, tuple) else (k,) for k in keys]
    order = _order_key(order_by)
    exprs = []
    for v in values:
        for k in keys:
            match = None
            for c, kv in zip(columns, k):
                m = _q(c) == F.lit(kv)
                match = m if match is None else match & m
            name = f"{v}_{'_'.join(str(x) for x in k)}"
            cell = G.agg_expr(aggfunc, F.when(match, _q(v)), order) if aggfunc not in ("first", "last") else None
            if aggfunc in ("first", "last"):
                # Order among the matching rows only: non-matching rows get a null key.
                cell = G.agg_expr(aggfunc, _q(v), F.when(match, order))
            if aggfunc == "count":
                cell = F.count(F.when(match, _q(v)))
            if fill_value is not None:
                cell = F.coalesce(cell, F.lit(fill_value))
            exprs.append(cell.alias(name))
    return grouped(base, index, exprs)


SUMMARY_COLUMNS = [
    "column_name",
    "count",
    "mean",
    "median",
    "std",
    "min",
    "max",
    "q25",
    "q75",
    "null_count",
    "null_percentage",
]


def summary_stats(
    df: DataFrame,
    columns: list[str] | None = None,
    approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """count, mean, median, std, min, max, q25, q75 and null figures per column.

    All columns are described by one aggregation pass (one quantile call per
    column computes the three quartiles), then stacked into one row per
    column. Columns without any value are omitted. Exact quartiles
    interpolate linearly and come from distributed selection (see
    `quantiles`); `approximate` uses `percentile_approx` with rank error
    about 1/accuracy, in the same single pass.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and not isinstance(f.dataType, T.BooleanType)]
    columns = [c for c in columns if c in df.columns]
    exact = {}
    if not approximate and columns:
        # Exact quartiles by distributed selection, entering as literals; the
        # narrow numeric columns are cached once for all columns' passes.
        from pyspark import StorageLevel

        from ledgerlens.operators.quantiles import exact_quantiles

        narrow = df.select(*[_q(c).cast("double").alias(f"_v{i}") for i, c in enumerate(columns)]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for i, _c in enumerate(columns):
                exact[i] = exact_quantiles(narrow, F.col(f"_v{i}"), [0.25, 0.5, 0.75])
        finally:
            narrow.unpersist()
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        v = _q(c).cast("double")
        if approximate:
            q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
        else:
            q = F.array(*[F.lit(x).cast("double") for x in exact[i]])
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.first(q).alias(f"q{i}") if not approximate else q.alias(f"q{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    rows = ", ".join(
        f"'{c}', n{i}, mean{i}, q{i}[1], std{i}, min{i}, max{i}, q{i}[0], q{i}[2], _rows - n{i}, "
        f"round(try_divide(100.0 * (_rows - n{i}), _rows), 2)"
        for i, c in enumerate(columns)
    )
    stacked = wide.selectExpr(f"stack({len(columns)}, {rows}) as ({', '.join(SUMMARY_COLUMNS)})")
    return stacked.filter(F.col("count") > 0).select(
        F.col("column_name").cast("string"),
        F.col("count").cast("bigint"),
        *[F.col(c).cast("double") for c in ["mean", "median", "std", "min", "max", "q25", "q75"]],
        F.col("null_count").cast("bigint"),
        F.col("null_percentage").cast("double"),
    )


def financial_stats(df: DataFrame, column: str = "amount") -> DataFrame:
    """Total, positive, negative and zero parts of a money column in one pass."""
    v = _q(column)
    return df.agg(
        F.coalesce(F.sum(v), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum(F.when(v > 0, v)), F.lit(0.0)).alias("positive_sum"),
        F.coalesce(F.sum(F.when(v < 0, v)), F.lit(0.0)).alias("negative_sum"),
        F.count_if(v > 0).alias("positive_count"),
        F.count_if(v < 0).alias("negative_count"),
        F.count_if(v == 0).alias("zero_count"),
    )


def _with_period_text(df: DataFrame, date_column: str, name: str, kind: str) -> DataFrame:
    d = date_of(df, date_column, iso_text=True)
    if kind == "month":
        label = F.date_format(d, "yyyy-MM")
    else:
        label = F.concat(F.date_format(d, "yyyy"), F.lit("-Q"), F.quarter(d).cast("string"))
    if name in df.columns:
        return df
    return df.withColumn(name, label)


def transaction_summary(df: DataFrame) -> DataFrame:
    """Per account, type and date: amount sum, count and mean; type count."""
    keys = ["account", "transaction_type", "transaction_date"]
    return grouped(
        df,
        keys,
        [
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_sum"),
            F.count("amount").alias("amount_count"),
            F.avg("amount").alias("amount_mean"),
            F.count("transaction_type").alias("transaction_type_count"),
        ],
    )


def customer_summary(df: DataFrame) -> DataFrame:
    """Per customer and month (yyyy-MM): amount sum and count; distinct types."""
    df = _with_period_text(df, "transaction_date", "month", "month")
    keys = ["customer_id", "month"]
    return grouped(
        df,
        keys,
        [
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_sum"),
            F.count("amount").alias("amount_count"),
            F.count_distinct("transaction_type").alias("transaction_type_unique_count"),
        ],
    )


def regional_summary(df: DataFrame) -> DataFrame:
    """Per region and quarter (yyyy-Qn): amount sum and mean; count sum."""
    df = _with_period_text(df, "transaction_date", "quarter", "quarter")
    keys = ["region", "quarter"]
    return grouped(
        df,
        keys,
        [
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_sum"),
            F.avg("amount").alias("amount_mean"),
            F.coalesce(F.sum("transaction_count"), F.lit(0)).cast("bigint").alias("transaction_count_sum"),
        ],
    )


def credit_debit_by_day(df: DataFrame) -> DataFrame:
    """Per account and day: credited and debited totals and row counts."""
    keys = ["account", "transaction_date"]
    t = F.col("transaction_type")
    exprs = [
        F.coalesce(F.sum(F.when(t == "Credit", F.col("amount"))), F.lit(0.0)).alias("credit_total"),
        F.coalesce(F.sum(F.when(t == "Debit", F.col("amount"))), F.lit(0.0)).alias("debit_total"),
        F.count_if(t == "Credit").alias("credit_count"),
        F.count_if(t == "Debit").alias("debit_count"),
    ]
    return grouped(df, keys, exprs, having=(F.col("credit_count") + F.col("debit_count")) > 0)


def share_of_total(series: DataFrame, x: str, y: str, n: int = 10) -> DataFrame:
    """The first `n` rows by `x`, each with its percentage of those rows' total."""
    top = series.orderBy(x).limit(n)
    total = top.agg(F.sum(y).alias("_total"))
    return top.crossJoin(F.broadcast(total)).select(
        x, y, F.try_divide(F.col(y) * F.lit(100.0), F.when(F.col("_total") != 0, F.col("_total"))).alias("share_percent")
    )


def top_n(df: DataFrame, order: list[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first `n` rows in `order`, numbered from 1 (a global top-k)."""
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(n).withColumn(rank_name, F.row_number().over(w))


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first `n` rows of each group in `order`, numbered from 1.

    The rank filter becomes a per-partition group limit before the shuffle,
    so a hot group contributes at most `n` rows per input partition.
    """
    w = Window.partitionBy(*[_q(g) for g in group]).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n)


def custom_aggregation(
    df: DataFrame,
    filters: list[Column],
    group_by: list[str],
    aggregations: dict[str, Column],
    sort_by: list[Column],
    limit: int | None,
    rank_name: str = "rank",
) -> DataFrame:
    """Filter, aggregate, sort and keep the first rows, numbered by rank."""
    for f in filters:
        df = df.filter(F.coalesce(f, F.lit(False)))
    agg = grouped(df, group_by, [e.alias(n) for n, e in aggregations.items()])
    if limit is None:
        w = Window.orderBy(*sort_by)
        return agg.withColumn(rank_name, F.row_number().over(w))
    out = top_n(agg, sort_by, limit, rank_name)
    return out.select(F.col(rank_name).cast("int").alias(rank_name), *[c for c in out.columns if c != rank_name])
