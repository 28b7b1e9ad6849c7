"""Ledger jobs: each reads the uploaded ledger lines under `base_dir`,
normalizes them and runs one report. Every job takes (spark, base_dir) and
returns a lazy DataFrame, except where a job's purpose is to write tables,
in which case it writes them and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.operators import aggregate as A
from ledgerlens.operators import clean as C
from ledgerlens.operators import flags as FL
from ledgerlens.operators import normalize as N
from ledgerlens.operators import profile as P
from ledgerlens.plans.joblog import append_log_rows, log_operation
from ledgerlens.session import new_output_dir
from ledgerlens.sources.tables import LEDGER_SCHEMA, read_table

# Stored order of ledger lines: upload, line, arrival.
LEDGER_ROW_ORDER = ["file_id", "line_no", "loaded_at"]

NUMERIC_LEDGER_COLUMNS = ["line_no", "customer_id", "amount", "transaction_count"]
TEXT_LEDGER_COLUMNS = ["file_id", "txn_id", "account", "transaction_date", "transaction_type", "region", "memo"]


def raw_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ledger_entries", LEDGER_SCHEMA)


def normalized_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger lines with ISO dates, parsed amounts and Credit/Debit labels."""
    return N.normalize_ledger(raw_ledger(spark, base_dir))


# ---------------------------------------------------------------- ingest


def ingest_ledger(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read, profile raw, normalize by role, write, and register the uploads.

    Writes under `out_dir` (a fresh folder in the shared work area by
    default): `ledger/` the normalized lines, `profile/` the raw per-upload
    column profile, and `catalog/` the upload catalog with the ingested
    uploads marked processed and normalized. One processing log row per
    upload is appended. Returns the written normalized ledger.
    """
    from ledgerlens.plans.catalog import describe_columns, register_upload_profiles, upload_profiles

    out = out_dir or new_output_dir(spark, "ingest_ledger")
    raw = raw_ledger(spark, base_dir)
    describe_columns(raw).write.mode("overwrite").parquet(f"{out}/profile")
    normalized = N.normalize_ledger(raw)
    normalized.write.mode("overwrite").parquet(f"{out}/ledger")
    written = spark.read.schema(normalized.schema).parquet(f"{out}/ledger")
    catalog = read_table(spark, base_dir, "file_uploads")
    profiles = upload_profiles(spark.read.parquet(f"{out}/profile"), P.duplicate_rows(raw))
    register_upload_profiles(catalog, written, profiles).write.mode("overwrite").parquet(f"{out}/catalog")
    per_upload = written.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_processed"))
    append_log_rows(
        spark,
        per_upload.select(
            "file_id",
            F.lit("normalize").alias("operation_type"),
            F.lit("success").alias("operation_status"),
            F.lit('{"job": "ingest_ledger"}').alias("operation_details"),
            "rows_processed",
            F.current_timestamp().cast("timestamp_ntz").alias("created_at"),
        ),
    )
    return written


# ---------------------------------------------------------------- reports


def daily_account_credit_debit(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.credit_debit_by_day(normalized_ledger(spark, base_dir))


def transaction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.transaction_summary(normalized_ledger(spark, base_dir))


def customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.customer_summary(normalized_ledger(spark, base_dir))


def regional_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.regional_summary(normalized_ledger(spark, base_dir))


def pivot_region_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount sums by region (rows) and transaction count 1-4 (columns)."""
    return A.pivot(normalized_ledger(spark, base_dir), "region", "transaction_count", "amount", "sum", 0.0, keys=[1, 2, 3, 4])


def summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.summary_stats(normalized_ledger(spark, base_dir), ["amount", "transaction_count"])


def summary_stats_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.summary_stats(normalized_ledger(spark, base_dir), ["amount", "transaction_count"], approximate=True)


def financial_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.financial_stats(normalized_ledger(spark, base_dir), "amount")


def group_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.group_by(normalized_ledger(spark, base_dir), ["region"], ["amount"], "sum")


def group_by_region_all_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    from ledgerlens.functions.aggregates import AGG_FUNCTIONS

    return A.group_by_multi(normalized_ledger(spark, base_dir), ["region"], {"amount": AGG_FUNCTIONS}, order_by=LEDGER_ROW_ORDER)


def _resample(spark, base_dir, frequency, aggregation, extra=None):
    return A.resample(
        normalized_ledger(spark, base_dir),
        "transaction_date",
        "amount",
        frequency,
        aggregation,
        additional_columns=extra,
        order_by=LEDGER_ROW_ORDER,
        iso_text=True,
    )


def resample_quarter_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much money arrives in each quarter of an hour?"""
    total = F.round(F.coalesce(F.sum("amount"), F.lit(0.0)), 6)
    return A.resample_instants(normalized_ledger(spark, base_dir), "loaded_at", 15, {"amount_sum": total}, {"amount_sum": 0.0})


def resample_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return _resample(spark, base_dir, "M", "sum")


def resample_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    return _resample(spark, base_dir, "W", "mean")


def resample_multi(spark: SparkSession, base_dir: str) -> DataFrame:
    return _resample(spark, base_dir, "Q", "sum", ["transaction_count", "fx_rate"])


def resample_daily_median(spark: SparkSession, base_dir: str) -> DataFrame:
    return _resample(spark, base_dir, "D", "median")


def resample_yearly_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return _resample(spark, base_dir, "Y", "max")


def resample_quarterly_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return _resample(spark, base_dir, "Q", "count")


def share_of_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.share_of_total(resample_monthly(spark, base_dir), "transaction_date", "amount_sum", 10)


def top_credited_accounts(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The accounts with the largest credited amount (positive Credit rows)."""
    df = normalized_ledger(spark, base_dir)
    return A.custom_aggregation(
        df,
        filters=[F.col("amount") > 0, F.col("transaction_type") == "Credit"],
        group_by=["account"],
        aggregations={"amount_sum": F.sum("amount"), "row_count": F.count(F.lit(1))},
        sort_by=[F.col("amount_sum").desc(), F.col("account").asc()],
        limit=n,
    )


def preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ledger lines in arrival order, as stored."""
    raw = raw_ledger(spark, base_dir)
    out = A.top_n(raw, [F.col("loaded_at"), F.col("file_id"), F.col("line_no")], n, "position")
    return out.select(F.col("position").cast("int"), *raw.columns)


# ---------------------------------------------------------------- cleaning


def drop_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.drop_missing(normalized_ledger(spark, base_dir))


def fill_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    # Line numbers are never null and stay whole numbers.
    return C.fill_mean(normalized_ledger(spark, base_dir), [c for c in NUMERIC_LEDGER_COLUMNS if c != "line_no"])


def fill_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.fill_mode(normalized_ledger(spark, base_dir), TEXT_LEDGER_COLUMNS)


def remove_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.remove_outliers(normalized_ledger(spark, base_dir), NUMERIC_LEDGER_COLUMNS)


CLEAN_AGG_COLUMNS = ["account", "transaction_type", "transaction_date", "amount", "region"]


def clean_and_aggregate(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Default cleaning, then amount sum and mean per region, written as JSON.

    The input row count after cleaning is observed while the result is
    written and recorded in the processing log.
    """
    from pyspark.sql import Observation

    from ledgerlens.plans.rules import validate_group_by

    df = normalized_ledger(spark, base_dir).select(*CLEAN_AGG_COLUMNS)
    cleaned = C.clean(df, "drop", "keep", ["transaction_date"], iso_dates=True)
    validate_group_by(cleaned.columns, ["region"], {"amount": ["sum", "mean"]})
    obs = Observation("clean_and_aggregate")
    cleaned = cleaned.observe(obs, F.count(F.lit(1)).alias("input_rows"))
    result = cleaned.groupBy("region").agg(
        F.sum("amount").alias("amount_sum"), F.avg("amount").alias("amount_mean"), F.count(F.lit(1)).alias("row_count")
    )
    out = out_dir or new_output_dir(spark, "clean_and_aggregate")
    result.write.mode("overwrite").json(out)
    input_rows = obs.get.get("input_rows")
    log_operation(spark, "aggregate", details={"type": "group_by", "input_rows": input_rows}, rows_processed=input_rows)
    return spark.read.schema(result.schema).json(out)


def clean_and_summarize(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = CLEAN_AGG_COLUMNS + ["transaction_count"]
    cleaned = C.drop_missing(normalized_ledger(spark, base_dir).select(*cols))
    return A.summary_stats(cleaned, ["amount", "transaction_count"])


# ---------------------------------------------------------------- flags


FLAG_KEYS = ["file_id", "line_no", "loaded_at"]


def flag_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    df = normalized_ledger(spark, base_dir).select(*FLAG_KEYS, "amount")
    return FL.flag_threshold(df, "amount", 5000, ">", "high_amount_flag")


def flag_iqr(spark: SparkSession, base_dir: str) -> DataFrame:
    df = normalized_ledger(spark, base_dir).select(*FLAG_KEYS, "amount")
    return FL.flag_iqr(df, "amount", "amount_outlier")


def flag_iqr_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    df = normalized_ledger(spark, base_dir).select(*FLAG_KEYS, "amount")
    return FL.flag_iqr(df, "amount", "amount_outlier", approximate=True)


def flag_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    df = normalized_ledger(spark, base_dir).select(*FLAG_KEYS, "amount")
    return FL.flag_zscore(df, "amount", "amount_zscore_flag")


def flag_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    df = normalized_ledger(spark, base_dir).select(*FLAG_KEYS, "memo")
    return FL.flag_regex(df, "memo", "^Ref [0-9]+", "memo_ref_flag")


def flag_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    df = normalized_ledger(spark, base_dir).select(*FLAG_KEYS, "transaction_type")
    return FL.flag_exact(df, "transaction_type", "FEE", "fee_flag")


def flag_contains(spark: SparkSession, base_dir: str) -> DataFrame:
    df = normalized_ledger(spark, base_dir).select(*FLAG_KEYS, "memo")
    return FL.flag_contains(df, "memo", "inv/2025", "memo_inv_flag")


def text_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.text_filter(normalized_ledger(spark, base_dir), {"region": "europe", "memo": "ka", "account": ""})


# ---------------------------------------------------------------- normalization variants


def to_datetime(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = raw_ledger(spark, base_dir)
    return raw.select(*FLAG_KEYS, X.parse_timestamp(F.col("transaction_date")).alias("transaction_ts"))


def iso_dates_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-or-nothing date rewrite per upload; uploads left unchanged are logged.

    One failed log row per such upload is appended to the job log.
    """
    raw = raw_ledger(spark, base_dir).select(*FLAG_KEYS, "transaction_date")
    strict = N.iso_dates_strict(raw, "transaction_date", ["file_id"]).select(*FLAG_KEYS, "transaction_date", "date_step_failed")
    append_log_rows(spark, iso_date_failures(strict).withColumn("created_at", F.current_timestamp().cast("timestamp_ntz")))
    return strict


def iso_date_failures(strict: DataFrame) -> DataFrame:
    """One log line per upload whose dates were left unchanged."""
    return (
        strict.filter("date_step_failed")
        .select("file_id")
        .distinct()
        .select(
            "file_id",
            F.lit("normalize").alias("operation_type"),
            F.lit("failed").alias("operation_status"),
            F.lit("iso_dates: some dates do not parse; column left unchanged").alias("error_message"),
        )
    )


NORMALIZE_STEPS = [
    {"type": "convert_to_snake_case"},
    {"type": "strip_whitespace", "column": "region"},
    {"type": "convert_date", "column": "transaction_date"},
    {"type": "convert_numeric", "column": "transaction_count"},
    {"type": "standardize_currency", "column": "amount"},
]


def normalize_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered normalization steps; each applied or failed step is logged.

    Steps keep the row count, so the log's row count is the input's (a
    Parquet footer count, without scanning the data).
    """
    raw = raw_ledger(spark, base_dir)
    df, steps = N.normalize_steps(raw, NORMALIZE_STEPS)
    rows = raw.count()
    log_operation(spark, "normalize", details={"steps": [{**st, "rows": rows} for st in steps]}, rows_processed=rows)
    return df


def normalize_custom(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.normalize_custom(
        raw_ledger(spark, base_dir),
        column_mappings={"transaction_type": "txn_type"},
        type_conversions={"transaction_count": "boolean"},
        value_mappings={
            "region": {"EUROPE": "Europe", "NORTH AMERICA": "North America"},
            "txn_type": {"C": "Credit", "D": "Debit"},
        },
        date_formats={"transaction_date": "%d/%m/%Y"},
        currency_columns=["amount"],
    )


def normalization_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.normalization_audit(raw_ledger(spark, base_dir))


def chart_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload: x is the date text (or row index), y the amount's leading number."""
    from ledgerlens.operators.ordering import row_index

    raw = raw_ledger(spark, base_dir).select("file_id", "line_no", "loaded_at", "transaction_date", "amount")
    ranked = row_index(raw, "file_id", ["line_no", "loaded_at"])
    return ranked.select(
        "file_id",
        "row_index",
        F.coalesce(F.col("transaction_date"), F.col("row_index").cast("string")).alias("x"),
        X.leading_number(F.col("amount")).alias("y"),
    )
