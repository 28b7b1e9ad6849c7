"""Declarative rules: normalization, aggregation and flag rules as JSON configs.

A rule is `{"name", "family", "type", "config"}`. Normalization rules run
in order, each on the previous result. Aggregation and flag rules each see
the normalized table and never each other's output. All flags are added in
one projection; the whole-table statistics they need (quartiles, mean and
deviation) come from a single aggregation joined as a one-row broadcast.
Rules are small configuration values read on the driver; the data never is.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import aggregates as G
from ledgerlens.operators import aggregate as A
from ledgerlens.operators import flags as FL
from ledgerlens.operators import normalize as N

RULE_TYPES = {
    "normalization": ["column_mapping", "data_type_conversion", "value_mapping", "date_format", "currency_cleanup"],
    "aggregation": ["group_by", "time_series", "summary_stats"],
    "flag": ["threshold", "outlier", "pattern"],
}


class RuleError(ValueError):
    """A rule whose type, function or operator is not supported."""


def rule(name: str, family: str, type_: str, config: dict) -> dict:
    return {"name": name, "family": family, "type": type_, "config": config}


def load_rules(rule_table: DataFrame, names: list[str] | None = None) -> list[dict]:
    """Read stored rules (a small table) into rule dicts, in rule_id order."""
    df = rule_table
    if names is not None:
        df = df.filter(F.col("rule_name").isin(names))
    rows = df.orderBy("rule_id").select("rule_name", "rule_family", "rule_type", "config").collect()
    out = []
    for r in rows:
        try:
            cfg = json.loads(r["config"])
        except (TypeError, ValueError) as err:
            raise RuleError(f"rule {r['rule_name']!r} has an invalid config: {err}") from err
        out.append(rule(r["rule_name"], r["rule_family"], r["rule_type"], cfg))
    if names is not None:
        missing = sorted(set(names) - {r["name"] for r in out})
        if missing:
            raise RuleError(f"unknown rule names: {missing}")
    return out


def check_rule(r: dict) -> None:
    family, kind, cfg = r["family"], r["type"], r["config"]
    if family not in RULE_TYPES or kind not in RULE_TYPES[family]:
        raise RuleError(f"rule {r['name']!r}: unsupported {family} rule type {kind!r}")
    if kind == "threshold" and cfg.get("operator", ">") not in FL.OPERATORS:
        raise RuleError(f"rule {r['name']!r}: unsupported operator {cfg.get('operator')!r}")
    if kind == "outlier" and cfg.get("method", "iqr") not in ("iqr", "zscore"):
        raise RuleError(f"rule {r['name']!r}: unsupported outlier method {cfg.get('method')!r}")
    if kind == "pattern" and cfg.get("pattern_type", "regex") not in ("regex", "exact", "contains"):
        raise RuleError(f"rule {r['name']!r}: unsupported pattern type {cfg.get('pattern_type')!r}")
    if kind == "group_by":
        for fns in cfg.get("aggregations", {}).values():
            try:
                G.check_functions([fns] if isinstance(fns, str) else fns)
            except ValueError as err:
                raise RuleError(f"rule {r['name']!r}: {err}") from err
    if kind == "time_series":
        try:
            G.check_functions([cfg.get("aggregation", "sum")])
            G.period_label(F.lit(None), cfg.get("frequency", "D"))
        except ValueError as err:
            raise RuleError(f"rule {r['name']!r}: {err}") from err


def validate_group_by(columns: list[str], group_by: list[str], aggregations: dict) -> None:
    """Check a group-by config against the columns present (after cleaning)."""
    missing = [c for c in list(group_by) + list(aggregations) if c not in columns]
    if missing:
        raise RuleError(f"aggregation names absent columns: {missing}")
    for fns in aggregations.values():
        G.check_functions([fns] if isinstance(fns, str) else fns)


def apply_normalization(df: DataFrame, r: dict) -> DataFrame:
    kind, cfg = r["type"], r["config"]
    if kind == "column_mapping":
        return N.rename_columns(df, cfg.get("mapping", {}))
    if kind == "data_type_conversion":
        return N.convert_types(df, cfg.get("conversions", {}))
    if kind == "value_mapping":
        return N.map_values(df, cfg.get("mappings", {}))
    if kind == "date_format":
        return N.format_dates(df, cfg.get("columns", []), cfg.get("output_format", "%Y-%m-%d"))
    if kind == "currency_cleanup":
        return N.currency_cleanup(df, cfg.get("columns", []), cfg.get("symbols"))
    raise RuleError(f"unsupported normalization rule type {kind!r}")


def aggregation_result(df: DataFrame, r: dict, order_by: list[str] | None = None) -> DataFrame | None:
    """The result table of one aggregation rule; None when it names absent columns."""
    kind, cfg = r["type"], r["config"]
    if kind == "group_by":
        keys = cfg.get("group_by", [])
        aggs = cfg.get("aggregations", {})
        if any(c not in df.columns for c in list(keys) + list(aggs)):
            return None
        return A.group_by_multi(df, keys, aggs, order_by=order_by)
    if kind == "time_series":
        dcol, vcol = cfg.get("date_column"), cfg.get("value_column")
        if dcol not in df.columns or vcol not in df.columns:
            return None
        return A.resample(df, dcol, vcol, cfg.get("frequency", "D"), cfg.get("aggregation", "sum"), order_by=order_by)
    if kind == "summary_stats":
        return A.summary_stats(df, cfg.get("columns") or None).drop("null_count", "null_percentage")
    raise RuleError(f"unsupported aggregation rule type {kind!r}")


def flag_column_name(r: dict) -> str:
    if r["type"] == "threshold":
        return r["config"].get("flag_name") or r["name"]
    return r["name"]


def add_flags(df: DataFrame, rules: list[dict]) -> DataFrame:
    """Add one boolean column per flag rule, in one projection.

    Rules naming absent columns are skipped.
    """
    stats_exprs: list[Column] = []
    conds: dict[str, Column] = {}
    for i, r in enumerate(rules):
        cfg = r["config"]
        column = cfg.get("column")
        if column not in df.columns:
            continue
        name = flag_column_name(r)
        v = F.col(column)
        if r["type"] == "threshold":
            conds[name] = FL.threshold_condition(column, cfg.get("threshold"), cfg.get("operator", ">"))
        elif r["type"] == "pattern":
            conds[name] = FL.pattern_condition(column, cfg.get("pattern"), cfg.get("pattern_type", "regex"))
        elif r["type"] == "outlier":
            x = F.when(~F.isnan(v.cast("double")), v.cast("double"))
            if cfg.get("method", "iqr") == "iqr":
                lo, hi = FL.exact_fences(df, column)
                conds[name] = FL.outside(column, lo, hi)
            else:
                stats_exprs += [F.avg(x).alias(f"_m{i}"), F.stddev_samp(x).alias(f"_s{i}")]
                sd = F.when(F.col(f"_s{i}") > 0, F.col(f"_s{i}"))
                conds[name] = F.coalesce(F.abs(v - F.col(f"_m{i}")) / sd > F.lit(3.0), F.lit(False))
        else:
            raise RuleError(f"unsupported flag rule type {r['type']!r}")
    base = df
    if stats_exprs:
        base = df.crossJoin(F.broadcast(df.agg(*stats_exprs)))
    return base.select(*[F.col(c) for c in df.columns], *[c.alias(n) for n, c in conds.items()])


def apply_rules(df: DataFrame, rules: list[dict], order_by: list[str] | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Run rules: normalize in order, then flags and aggregations on the result.

    Returns the flagged normalized table and one result per aggregation rule
    (rules naming absent columns give no result).
    """
    for r in rules:
        check_rule(r)
    normalized = df
    for r in rules:
        if r["family"] == "normalization":
            normalized = apply_normalization(normalized, r)
    results = {}
    for r in rules:
        if r["family"] == "aggregation":
            res = aggregation_result(normalized, r, order_by)
            if res is not None:
                results[r["name"]] = res
    flagged = add_flags(normalized, [r for r in rules if r["family"] == "flag"])
    return flagged, results


# The shipped ledger templates: currency, date and type normalization; a
# type-by-account summary; a monthly amount series; an amount above 5000
# flag; and an IQR outlier flag.
LEDGER_TEMPLATES = [
    rule("currency_normalization", "normalization", "currency_cleanup", {"columns": ["amount", "transaction_amount", "value"], "symbols": ["$", "£", "€", "₹", "¥"]}),
    rule("date_normalization", "normalization", "date_format", {"columns": ["date", "transaction_date", "created_date"], "output_format": "%Y-%m-%d"}),
    rule("transaction_type_normalization", "normalization", "value_mapping", {"mappings": {"transaction_type": {"C": "Credit", "CR": "Credit", "D": "Debit", "DR": "Debit"}}}),
    rule("transaction_summary", "aggregation", "group_by", {"group_by": ["transaction_type", "account"], "aggregations": {"amount": ["sum", "count", "mean"]}}),
    rule("monthly_summary", "aggregation", "time_series", {"date_column": "transaction_date", "value_column": "amount", "frequency": "M", "aggregation": "sum"}),
    rule("high_amount", "flag", "threshold", {"column": "amount", "threshold": 5000, "operator": ">", "flag_name": "high_amount_flag"}),
    rule("amount_outlier", "flag", "outlier", {"column": "amount", "method": "iqr"}),
]


def write_rule_outputs(spark: SparkSession, flagged: DataFrame, results: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each aggregation result and the flagged table; return the flagged table read back."""
    for name, res in results.items():
        res.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    flagged.write.mode("overwrite").parquet(f"{out_dir}/flagged")
    return spark.read.schema(flagged.schema).parquet(f"{out_dir}/flagged")
