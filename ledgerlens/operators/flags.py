"""Row flags: thresholds, IQR and z-score outliers, patterns, text filters.

A flag is a boolean column; null never matches. Whole-table statistics
(quartiles, mean and deviation) are computed by one small aggregation and
attached with a broadcast cross join of that single row, so the flagged
table is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPERATORS = {
    ">": lambda a, b: a > b,
    "<": lambda a, b: a < b,
    ">=": lambda a, b: a >= b,
    "<=": lambda a, b: a <= b,
    "==": lambda a, b: a == b,
}


def _q(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def threshold_condition(column: str, threshold, operator: str = ">") -> Column:
    if operator not in OPERATORS:
        raise ValueError(f"unsupported operator {operator!r}; use one of {list(OPERATORS)}")
    v = _q(column)
    # NaN compares above every number in Spark; treat it as missing.
    v = F.when(~F.isnan(v), v)
    return F.coalesce(OPERATORS[operator](v, F.lit(threshold)), F.lit(False))


def flag_threshold(df: DataFrame, column: str, threshold, operator: str = ">", flag_name: str | None = None) -> DataFrame:
    name = flag_name or f"{column}_flag"
    return df.withColumn(name, threshold_condition(column, threshold, operator))


def pattern_condition(column: str, pattern: str, pattern_type: str = "regex") -> Column:
    """regex: unanchored case-sensitive search; exact: equality; contains: literal substring."""
    v = _q(column)
    text = v.cast("string")
    if pattern_type == "regex":
        c = text.rlike(pattern)
    elif pattern_type == "exact":
        c = text == F.lit(pattern)
    elif pattern_type == "contains":
        c = text.contains(F.lit(pattern))
    else:
        raise ValueError(f"unknown pattern type {pattern_type!r}")
    return F.coalesce(c, F.lit(False))


def flag_regex(df: DataFrame, column: str, pattern: str, flag_name: str) -> DataFrame:
    return df.withColumn(flag_name, pattern_condition(column, pattern, "regex"))


def flag_exact(df: DataFrame, column: str, pattern: str, flag_name: str) -> DataFrame:
    return df.withColumn(flag_name, pattern_condition(column, pattern, "exact"))


def flag_contains(df: DataFrame, column: str, pattern: str, flag_name: str) -> DataFrame:
    return df.withColumn(flag_name, pattern_condition(column, pattern, "contains"))


def iqr_fences(df: DataFrame, column: str, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """One row (lo, hi): the 1.5 IQR fences of the non-null values."""
    v = _q(column).cast("double")
    v = F.when(~F.isnan(v), v)
    q = (
        F.percentile_approx(v, [0.25, 0.75], accuracy)
        if approximate
        else F.percentile(v, F.array(F.lit(0.25), F.lit(0.75)))
    )
    return df.agg(q.alias("_q")).select(
        (F.col("_q")[0] - F.lit(1.5) * (F.col("_q")[1] - F.col("_q")[0])).alias("_lo"),
        (F.col("_q")[1] + F.lit(1.5) * (F.col("_q")[1] - F.col("_q")[0])).alias("_hi"),
    )


def exact_fences(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    """The 1.5 IQR fences from exact quartiles, found by distributed selection."""
    from ledgerlens.operators.quantiles import exact_quantiles

    q25, q75 = exact_quantiles(df, _q(column), [0.25, 0.75])
    if q25 is None:
        return None, None
    return q25 - 1.5 * (q75 - q25), q75 + 1.5 * (q75 - q25)


def outside(column: str, lo: float | None, hi: float | None) -> Column:
    if lo is None:
        return F.lit(False)
    v = _q(column)
    return F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))


def flag_iqr(df: DataFrame, column: str, flag_name: str, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """True when the value lies strictly outside the 1.5 IQR fences.

    Exact fences come from distributed selection and enter the plan as
    literals; approximate ones from a one-row `percentile_approx` broadcast.
    """
    if not approximate:
        lo, hi = exact_fences(df, column)
        return df.withColumn(flag_name, outside(column, lo, hi))
    fences = iqr_fences(df, column, approximate, accuracy)
    v = _q(column)
    cond = F.coalesce((v < F.col("_lo")) | (v > F.col("_hi")), F.lit(False))
    return df.crossJoin(F.broadcast(fences)).withColumn(flag_name, cond).drop("_lo", "_hi")


def zscore_stats(df: DataFrame, column: str) -> DataFrame:
    v = _q(column).cast("double")
    v = F.when(~F.isnan(v), v)
    return df.agg(F.avg(v).alias("_mean"), F.stddev_samp(v).alias("_sd"))


def flag_zscore(df: DataFrame, column: str, flag_name: str, limit: float = 3.0) -> DataFrame:
    """True when |value - mean| / sample sd exceeds `limit`; false when sd is 0 or undefined."""
    stats = zscore_stats(df, column)
    v = _q(column)
    z = F.abs(v - F.col("_mean")) / F.when(F.col("_sd") > 0, F.col("_sd"))
    return df.crossJoin(F.broadcast(stats)).withColumn(flag_name, F.coalesce(z > F.lit(limit), F.lit(False))).drop("_mean", "_sd")


def text_filter(df: DataFrame, filters: dict[str, str]) -> DataFrame:
    """Keep rows whose every filtered column contains the filter text, ignoring case.

    An empty filter passes every row; a null value fails a non-empty filter.
    """
    cond = F.lit(True)
    for column, text in filters.items():
        if not text:
            continue
        cond = cond & F.coalesce(F.lower(_q(column).cast("string")).contains(F.lit(text.lower())), F.lit(False))
    return df.filter(cond)


def scope(df: DataFrame, user_id: str, days: int, as_of, user_col: str = "user_id", ts_col: str = "created_at") -> DataFrame:
    """One owner's rows whose time lies in [as_of - days, as_of], ends included."""
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.expr(f"INTERVAL {int(days)} DAYS")
    return df.filter((_q(user_col) == F.lit(user_id)) & _q(ts_col).between(start, end))


def flag_summary(flagged: DataFrame, flag_columns: dict[str, str]) -> DataFrame:
    """Matches, total rows and percentage per flag, from one aggregation.

    `flag_columns` maps a rule name to its boolean column.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    names = list(flag_columns.items())
    for i, (_, col) in enumerate(names):
        aggs.append(F.count_if(_q(col)).alias(f"m{i}"))
    rows = ", ".join(f"'{rule}', m{i}" for i, (rule, _) in enumerate(names))
    wide = flagged.agg(*aggs)
    return wide.selectExpr(f"stack({len(names)}, {rows}) as (rule_name, flagged_count)", "_total").select(
        F.col("rule_name").cast("string"),
        F.col("flagged_count").cast("bigint"),
        F.col("_total").cast("bigint").alias("total_count"),
        F.try_divide(F.col("flagged_count") * F.lit(100.0), F.when(F.col("_total") > 0, F.col("_total"))).alias("percentage"),
    )
