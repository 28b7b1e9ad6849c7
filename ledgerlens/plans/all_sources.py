"""One normalized ledger from uploads of every kind, each with column names of its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.functions.roles import role_col
from ledgerlens.plans.joblog import append_log_rows
from ledgerlens.session import new_output_dir
from ledgerlens.sources import file_rows as FR
from ledgerlens.sources import payloads as PL
from ledgerlens.sources.tables import read_table

#: Ledger columns and the role that a source's column must have to fill them.
ROLES = {"transaction_date": "date", "amount": "amount", "transaction_type": "type", "account": "account"}


def _payload_rows(payloads: DataFrame) -> DataFrame:
    """Records of fetched payloads as rows with a header, and the payloads that give none."""
    fields = ["date", "amount", "transaction_type", "account", "memo"]
    source = F.col("payload_id").cast("string").alias("source_id")
    rows = PL.payload_records(payloads).select(
        source,
        F.col("record_no").alias("row_number"),
        F.array(*map(F.lit, fields)).alias("header"),
        F.array(*[F.col(c).cast("string") for c in fields]).alias("fields"),
    )
    return rows.unionByName(PL.payload_rejects(payloads).select(source, "reason"), allowMissingColumns=True)


def source_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of CSV uploads, workbooks, downloaded files and API payloads, as their files hold them."""

    def files(table: str, name: str) -> DataFrame:
        return read_table(spark, base_dir, table).select(F.col(name).alias("source_id"), "content")

    kinds = {
        "csv": FR.csv_rows(files("csv_uploads", "file_id")),
        "workbook": FR.workbook_rows(files("workbook_files", "path")),
        "remote": FR.downloaded_rows(read_table(spark, base_dir, "remote_files")),
        "api": _payload_rows(read_table(spark, base_dir, "api_payloads")),
    }
    rows = None
    for kind, found in kinds.items():
        named = found.select(F.lit(kind).alias("source"), "*")
        rows = named if rows is None else rows.unionByName(named)
    return rows


def by_role(role: str) -> Column:
    """The value of a row's first column with a role; null where no column has it."""
    place = F.array_position(F.transform("header", role_col), role)
    return F.when(place > 0, F.get("fields", (place - 1).cast("int")))


def describe_sources(rows: DataFrame) -> DataFrame:
    """Per source and column: name, role, rows and nulls."""
    cells = rows.select("source", "source_id", F.posexplode(F.arrays_zip("header", "fields")).alias("position", "c"))
    counts = cells.groupBy("source", "source_id", "position", F.col("c.header").alias("column_name")).agg(
        F.count("*").alias("row_count"), F.count_if(F.col("c.fields").isNull()).alias("null_count")
    )
    return counts.withColumn("role", role_col(F.col("column_name")))


def ingest_all_sources(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring every source into one ledger: dates, amounts and types normalized, accounts as written.

    Writes `rows` (the rows as read), `profile` (their columns, before anything is
    changed), `unreadable` (sources without rows, with the reason) and `ledger`,
    which is returned. Logs for each source how many values were normalized and
    how many could not be.
    """
    out = out_dir or new_output_dir(spark, "ingest_all_sources")
    read = source_rows(spark, base_dir)
    # The files are read once; rows and sources without any go to folders of their own.
    read.withColumn("unreadable", F.col("reason").isNotNull()).write.partitionBy("unreadable").parquet(f"{out}/rows")
    stored = spark.read.schema(read.schema.add("unreadable", "boolean")).parquet(f"{out}/rows")
    stored.where("unreadable").select("source", "source_id", "reason").write.parquet(f"{out}/unreadable")
    rows = stored.where("not unreadable")
    describe_sources(rows).write.parquet(f"{out}/profile")
    raw = rows.select("source", "source_id", "row_number", *[by_role(role).alias(column) for column, role in ROLES.items()])
    ledger = raw.select(
        "source",
        "source_id",
        "row_number",
        X.iso_date("transaction_date").alias("transaction_date"),
        X.parse_amount("amount").alias("amount"),
        X.normalize_txn_type("transaction_type").alias("transaction_type"),
        "account",
        *[F.col(c).isNotNull().alias(f"has_{c}") for c in ROLES],
    )
    ledger.write.parquet(f"{out}/ledger")
    written = spark.read.schema(ledger.schema).parquet(f"{out}/ledger")
    steps = [
        F.struct(F.count(c).alias("normalized"), F.count_if(F.col(f"has_{c}") & F.col(c).isNull()).alias("failed")).alias(c)
        for c in ("transaction_date", "amount", "transaction_type")
    ]
    per_source = written.groupBy("source", "source_id").agg(F.count("*").alias("rows_processed"), F.to_json(F.struct(*steps)).alias("steps"))
    refused = spark.read.schema("source string, source_id string, reason string").parquet(f"{out}/unreadable")
    log = per_source.withColumn("operation_status", F.lit("success")).unionByName(
        refused.select("source", "source_id", F.col("reason").alias("error_message"), F.lit("failed").alias("operation_status")),
        allowMissingColumns=True,
    )
    append_log_rows(
        spark,
        log.select(
            F.col("source_id").alias("file_id"),
            F.lit("normalize").alias("operation_type"),
            "operation_status",
            F.col("steps").alias("operation_details"),
            "error_message",
            "rows_processed",
            F.current_timestamp().cast("timestamp_ntz").alias("created_at"),
        ),
    )
    return written.select("source", "source_id", "row_number", *ROLES)
