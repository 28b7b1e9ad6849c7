"""Jobs over ledger lines that count once, however often they were delivered or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.running import running_total
from ledgerlens.operators.versions import latest_lines, merge_arrivals
from ledgerlens.plans.ledger_jobs import normalized_ledger
from ledgerlens.session import new_output_dir

LINE = ["file_id", "line_no"]


def current_ledger(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Merge all deliveries into the stored ledger `table` and return its lines with their latest values.

    Without `table` a new one is written in the shared work area.
    """
    return merge_arrivals(table or new_output_dir(spark, "current_ledger"), normalized_ledger(spark, base_dir), LINE, "loaded_at", "amount")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared work area, for work that reads them more than once."""
    folder = new_output_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _complete_lines(spark: SparkSession, base_dir: str, known: list[str], more: list[str] = ()) -> DataFrame:
    """The latest version of each line that has a value in every column of `known`."""
    arrived = normalized_ledger(spark, base_dir).select(*LINE, "loaded_at", *known, *more)
    return latest_lines(arrived, LINE, "loaded_at", "amount").dropna(subset=known).select(*LINE, *more, *known)


def account_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is each account's balance after every day on which it has entries?"""
    lines = _complete_lines(spark, base_dir, ["account", "transaction_date", "amount"])
    daily = lines.groupBy("account", F.col("transaction_date").cast("date").alias("transaction_date")).agg(
        F.count("*").alias("entry_count"), F.sum("amount").alias("day_total")
    )
    stored = _stored(daily, "account_days")
    balances = running_total(stored, ["account"], "transaction_date", "day_total", F.trunc("transaction_date", "year"), "balance")
    return balances.select(
        "account", "transaction_date", "entry_count", F.round("day_total", 6).alias("day_total"), F.round("balance", 6).alias("balance")
    )


def repeated_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which ledger lines agree in account, day, amount and type with another line?

    Equal lines are counted in parts before they meet, and only counts above one
    are joined to the lines, so that a booking repeated very often is no one task's work.
    """
    same = ["account", "transaction_date", "amount", "transaction_type"]
    lines = _stored(_complete_lines(spark, base_dir, same, ["txn_id"]), "complete_lines")
    per_upload = lines.groupBy(*same, "file_id").agg(F.count("*").alias("n"))
    groups = per_upload.groupBy(*same).agg(F.sum("n").alias("line_count"), F.count("*").alias("upload_count")).where("line_count > 1")
    return lines.join(groups, same).select(*LINE, "txn_id", *same, "line_count", "upload_count")
