"""Jobs that run stored rules and the shipped templates over the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import flags as FL
from ledgerlens.plans import rules as R
from ledgerlens.plans.joblog import log_operation
from ledgerlens.plans.ledger_jobs import LEDGER_ROW_ORDER, normalized_ledger, raw_ledger
from ledgerlens.session import new_output_dir
from ledgerlens.sources.tables import read_table

STORED_NORMALIZATION = ["rename_ledger_headers", "currency_cleanup_std", "date_format_iso", "txn_type_codes"]
STORED_FLAGS = ["high_amount", "amount_outlier_iqr", "memo_ref_number", "fee_type"]

SUMMARY_FLAGS = [
    "high_amount",
    "negative_amount",
    "zero_amount",
    "round_thousand",
    "amount_outlier_iqr",
    "amount_outlier_z",
    "memo_ref_number",
    "fee_type",
    "memo_literal_dot",
    "account_hot",
]


def apply_stored_rules(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Selected stored rules over the raw ledger; writes each output, logs the run."""
    rules = R.load_rules(read_table(spark, base_dir, "rule_configs"), STORED_NORMALIZATION + STORED_FLAGS)
    flagged, results = R.apply_rules(raw_ledger(spark, base_dir), rules, LEDGER_ROW_ORDER)
    out = out_dir or new_output_dir(spark, "apply_stored_rules")
    written = R.write_rule_outputs(spark, flagged, results, out)
    log_operation(spark, "rule_engine", details={"rules": [r["name"] for r in rules], "output": out})
    return written


def ledger_templates(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The seven shipped templates; writes the summary, monthly series and flagged ledger."""
    flagged, results = R.apply_rules(raw_ledger(spark, base_dir), R.LEDGER_TEMPLATES, LEDGER_ROW_ORDER)
    out = out_dir or new_output_dir(spark, "ledger_templates")
    return R.write_rule_outputs(spark, flagged, results, out)


def flag_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches, rows and percentage of each stored flag rule over the normalized ledger."""
    rules = R.load_rules(read_table(spark, base_dir, "rule_configs"), SUMMARY_FLAGS)
    for r in rules:
        R.check_rule(r)
    flagged = R.add_flags(normalized_ledger(spark, base_dir), rules)
    return FL.flag_summary(flagged, {r["name"]: R.flag_column_name(r) for r in rules})
