"""Normalization operators: renames, type conversions, dates, money and codes.

Each operator is a `DataFrame -> DataFrame` function built from one
`select`, so a chain of them collapses into a single projection that runs
inside whole-stage code generation. A column named by an operator but
absent from the table is skipped, so one rule can list alternative names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import expressions as X
from ledgerlens.functions.roles import role_of


def _q(name: str):
    """Column reference that survives dots and odd characters in names."""
    return F.col(f"`{name.replace('`', '``')}`")


def _replace_columns(df: DataFrame, exprs: dict) -> DataFrame:
    """Replace the named columns in place, keeping column order."""
    return df.select(*[exprs[c].alias(c) if c in exprs else _q(c) for c in df.columns])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename all mapped columns at once; unmapped and absent names are ignored."""
    names = [mapping.get(c, c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"renaming would produce duplicate column names: {names}")
    return df.toDF(*names)


def snake_case_columns(df: DataFrame, column: str | None = None) -> DataFrame:
    """Rename one column, or every column, to snake case; collisions raise."""
    names = [X.snake_case(c) if column is None or c == column else c for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"snake case names collide: {names}")
    return df.toDF(*names)


def strip_whitespace(df: DataFrame, column: str) -> DataFrame:
    """Trim all outer white space of a text column; other types are untouched."""
    if column not in df.columns or not isinstance(df.schema[column].dataType, T.StringType):
        return df
    return _replace_columns(df, {column: X.strip(_q(column))})


def to_numeric(df: DataFrame, column: str) -> DataFrame:
    """Convert a column to double; values that do not read as numbers become null."""
    if column not in df.columns:
        return df
    dt = df.schema[column].dataType
    if isinstance(dt, T.NumericType):
        e = _q(column).cast("double")
    else:
        e = X.parse_number(_q(column).cast("string"))
    return _replace_columns(df, {column: e})


def to_datetime(df: DataFrame, column: str) -> DataFrame:
    """Convert date text to `timestamp_ntz`; unparseable text becomes null."""
    if column not in df.columns:
        return df
    dt = df.schema[column].dataType
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        e = _q(column).cast("timestamp_ntz")
    else:
        e = X.parse_timestamp(_q(column).cast("string"))
    return _replace_columns(df, {column: e})


def to_string(df: DataFrame, column: str) -> DataFrame:
    if column not in df.columns:
        return df
    return _replace_columns(df, {column: _q(column).cast("string")})


def to_boolean(df: DataFrame, column: str) -> DataFrame:
    """Truthiness cast: nonzero numbers and true tokens are true; null stays null."""
    if column not in df.columns:
        return df
    return _replace_columns(df, {column: X.to_boolean(_q(column))})


CONVERSIONS = {
    "numeric": to_numeric,
    "datetime": to_datetime,
    "string": to_string,
    "boolean": to_boolean,
}


def convert_types(df: DataFrame, conversions: dict[str, str]) -> DataFrame:
    for column, kind in conversions.items():
        if kind not in CONVERSIONS:
            raise ValueError(f"unknown conversion {kind!r} for column {column!r}")
        df = CONVERSIONS[kind](df, column)
    return df


def iso_dates(df: DataFrame, column: str) -> DataFrame:
    """Rewrite date text as `yyyy-MM-dd`; values that do not parse become null."""
    if column not in df.columns:
        return df
    return _replace_columns(df, {column: X.iso_date(_q(column).cast("string"))})


def iso_dates_strict(df: DataFrame, column: str, group_by: list[str]) -> DataFrame:
    """All-or-nothing ISO dates per group of rows (one upload).

    When every non-null value of a group parses, the group's values are
    rewritten as `yyyy-MM-dd`; otherwise they stay as stored. The boolean
    column `date_step_failed` tells which happened. The per-group outcome
    is a partial aggregation joined back on the group key, so a large
    upload is never gathered into one task.
    """
    src = _q(column)
    parsed = X.iso_date(src)
    bad = src.isNotNull() & parsed.isNull()
    outcome = df.groupBy(*group_by).agg(F.max(bad.cast("int")).cast("boolean").alias("date_step_failed"))
    joined = df.join(outcome, on=group_by, how="left")
    failed = F.coalesce(F.col("date_step_failed"), F.lit(False))
    return joined.withColumn(column, F.when(failed, src).otherwise(parsed)).withColumn("date_step_failed", failed)


def format_dates(df: DataFrame, columns: list[str], output_format: str = "%Y-%m-%d") -> DataFrame:
    """Parse date text and write it with a strftime format; failures are null."""
    exprs = {c: X.format_dates(_q(c).cast("string"), output_format) for c in columns if c in df.columns}
    return _replace_columns(df, exprs) if exprs else df


def parse_amounts(df: DataFrame, column: str, keep_raw: bool = False) -> DataFrame:
    """Money text to double with the default symbols; failures are null.

    With `keep_raw` the original text is kept as `<column>_raw`.
    """
    if column not in df.columns:
        return df
    out = _replace_columns(df, {column: X.parse_amount(_q(column).cast("string"))})
    if keep_raw:
        out = out.withColumn(f"{column}_raw", df[column].cast("string"))
    return out


def currency_cleanup(df: DataFrame, columns: list[str], symbols: list[str] | None = None) -> DataFrame:
    """Delete the given symbols literally (and commas), then parse what is left, as in `$ 5`; failure is null."""
    deleted = [*(X.CURRENCY_SYMBOLS if symbols is None else symbols), ","]
    exprs = {c: X.parse_number(X.delete_chars(_q(c).cast("string"), deleted)) for c in columns if c in df.columns}
    return _replace_columns(df, exprs) if exprs else df


def normalize_txn_type(df: DataFrame, column: str) -> DataFrame:
    """Strip type codes and map C/CR to Credit and D/DR to Debit."""
    if column not in df.columns:
        return df
    return _replace_columns(df, {column: X.normalize_txn_type(_q(column))})


def map_values(df: DataFrame, mappings: dict[str, dict]) -> DataFrame:
    """Recode whole values per column; unmapped values stay.

    Mappings are small literal dictionaries, compiled into a map literal
    inside the projection (no join).
    """
    exprs = {}
    for column, mapping in mappings.items():
        if column in df.columns:
            clean = {k: v for k, v in mapping.items() if v is not None}
            exprs[column] = X.map_values(_q(column), clean)
    return _replace_columns(df, exprs) if exprs else df


def column_roles(df: DataFrame) -> dict[str, str | None]:
    return {c: role_of(c) for c in df.columns}


def auto_normalize(df: DataFrame, roles: dict[str, str | None] | None = None, rename: bool = True) -> DataFrame:
    """Normalize by column role in one projection.

    Date columns become `yyyy-MM-dd` text, amount columns doubles, type
    columns Credit/Debit labels; account columns are left alone. Roles come
    from column names unless given. Finally every name is snake-cased.
    """
    roles = roles if roles is not None else column_roles(df)
    exprs = {}
    for c in df.columns:
        role = roles.get(c)
        dt = df.schema[c].dataType
        if not isinstance(dt, T.StringType):
            continue
        if role == "date":
            exprs[c] = X.iso_date(_q(c))
        elif role == "amount":
            exprs[c] = X.parse_amount(_q(c))
        elif role == "type":
            exprs[c] = X.normalize_txn_type(_q(c))
    out = _replace_columns(df, exprs)
    return snake_case_columns(out) if rename else out


def normalize_ledger(raw: DataFrame) -> DataFrame:
    """The ledger normalization: ISO dates, parsed amounts and type labels.

    Column names and every other column stay as stored.
    """
    return auto_normalize(raw, rename=False)


def apply_step(df: DataFrame, step: dict) -> DataFrame:
    kind = step["type"]
    column = step.get("column")
    if kind == "rename_column":
        return rename_columns(df, {column: step["new_name"]})
    if kind == "convert_to_snake_case":
        return snake_case_columns(df, column)
    if kind == "strip_whitespace":
        return strip_whitespace(df, column)
    if kind == "convert_date":
        return iso_dates(df, column)
    if kind == "convert_numeric":
        return to_numeric(df, column)
    if kind == "standardize_currency":
        return parse_amounts(df, column)
    raise ValueError(f"unknown normalization step {kind!r}")


def normalize_steps(df: DataFrame, steps: list[dict]) -> tuple[DataFrame, list[dict]]:
    """Apply ordered steps; return the result and a log line per step.

    The log records the step and the column count after it; row counts are
    unchanged by every step, so the log carries the schema width only and
    stays free of extra Spark jobs.
    """
    log = []
    for step in steps:
        try:
            df = apply_step(df, step)
            log.append({"step": step["type"], "column": step.get("column"), "status": "applied", "columns": len(df.columns)})
        except ValueError as err:
            log.append({"step": step["type"], "column": step.get("column"), "status": "failed", "error": str(err), "columns": len(df.columns)})
    return df, log


def normalize_custom(
    df: DataFrame,
    column_mappings: dict | None = None,
    type_conversions: dict | None = None,
    value_mappings: dict | None = None,
    date_formats: dict | None = None,
    currency_columns: list[str] | None = None,
) -> DataFrame:
    """Custom normalization in fixed order: rename, convert, recode, dates, money.

    `date_formats` maps a column to a strftime output format.
    """
    if column_mappings:
        df = rename_columns(df, column_mappings)
    if type_conversions:
        df = convert_types(df, type_conversions)
    if value_mappings:
        df = map_values(df, value_mappings)
    for column, fmt in (date_formats or {}).items():
        df = format_dates(df, [column], fmt)
    if currency_columns:
        df = currency_cleanup(df, currency_columns)
    return df


def normalization_audit(raw: DataFrame, steps: list[tuple[str, str]] | None = None) -> DataFrame:
    """Input, changed and failed cell counts of the ledger normalization steps.

    One aggregation over the raw table computes every step's counts: each
    output is re-derived from the input value inside the same projection.
    """
    steps = steps or [
        ("iso_dates", "transaction_date"),
        ("parse_amounts", "amount"),
        ("normalize_txn_type", "transaction_type"),
    ]
    aggs = []
    rows = []
    for i, (step, column) in enumerate(steps):
        src = _q(column)
        if step == "iso_dates":
            out = X.iso_date(src)
            changed = out.isNotNull() & (out != src)
        elif step == "parse_amounts":
            out = X.parse_amount(src)
            changed = out.isNotNull() & ~X.strip(src).rlike(X.NUMBER_PATTERN)
        elif step == "normalize_txn_type":
            out = X.normalize_txn_type(src)
            changed = out.isNotNull() & (out != src)
        else:
            raise ValueError(f"unknown audit step {step!r}")
        aggs += [
            F.count(src).alias(f"n{i}"),
            F.count_if(changed).alias(f"c{i}"),
            F.count_if(src.isNotNull() & out.isNull()).alias(f"f{i}"),
        ]
        rows.append(f"'{step}', '{column}', n{i}, c{i}, f{i}")
    stack = f"stack({len(steps)}, {', '.join(rows)}) as (step, column_name, non_null_in, changed_cells, failed_cells)"
    return raw.agg(*aggs).selectExpr(stack)
