"""Profiles, exports and merges whose tasks stay small on large ledgers."""

import re

from pyspark.sql import functions as F

from ledgerlens.functions.roles import currency_value_col
from ledgerlens.operators import profile as P
from ledgerlens.operators.versions import merge_arrivals
from ledgerlens.sources import sinks


def test_each_column_is_read_by_tasks_of_its_own(spark):
    uploads = spark.createDataFrame([("a", 1, "x"), ("a", 2, None), (None, 3, "y")], "file_id string, n int, t string")
    parts = P.cells(uploads).withColumn("task", F.spark_partition_id()).groupBy("task").agg(F.collect_set("column_name").alias("columns")).collect()
    assert len(parts) > 1 and all(len(r.columns) == 1 for r in parts)
    assert {tuple(r) for r in P.cells(uploads).collect()} == {
        ("a", "n", "1"), ("a", "n", "2"), (None, "n", "3"), ("a", "t", "x"), ("a", "t", None), (None, "t", "y")
    }


def test_sketches_of_small_uploads_are_small(spark):
    uploads = spark.range(3000).select(F.col("id").cast("string").alias("file_id"), F.when(F.col("id") > 0, F.col("id")).alias("n"))
    assert uploads.groupBy("file_id").agg(F.length(F.hll_sketch_agg("n", 14)).alias("size")).agg(F.max("size")).first()[0] < 100
    got = {r.file_id: r.distinct_count for r in P.profile_columns_approx(uploads).collect()}
    assert got == {str(i): min(i, 1) for i in range(3000)}
    assert "hll_sketch_agg" in P.profile_columns_approx(uploads)._jdf.queryExecution().toString()


def test_money_is_found_as_by_the_whole_amount(spark):
    texts = ["$5", "$,", "$", "5.00 USD", "5. USD", "5 . USD", "12EUR", "12 eur", "USD 7", "USD.7", "ABC,", "TXN001", "1.2.3 GBP", ".5 AB", "a,ABC", "", "\n5\n\nCHF"]
    whole = r"\$[\d,]+\.?\d*|[\d,]+\.?\d*\s*[A-Z]{3}|[A-Z]{3}\s*[\d,]+\.?\d*"
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", currency_value_col(F.col("t")).alias("money")).collect()
    assert {r.t: r.money for r in found} == {t: bool(re.search(whole, t, re.ASCII)) for t in texts}


def test_large_exports_are_dealt_over_files(spark, tmp_path):
    rows = spark.range(2 * sinks.CSV_FILE_ROWS + 1).coalesce(1)
    sinks.write_csv(rows, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 3
    back = sinks.read_csv(spark, str(tmp_path / "csv"), rows.schema)
    assert back.agg(F.count("*"), F.count_distinct("id"), F.max("id")).first()[:] == (rows.count(), rows.count(), rows.count() - 1)


def test_a_merge_deals_large_uploads_over_few_files(spark, tmp_path):
    lines = spark.range(4000).select(F.when(F.col("id") >= 0, "a").alias("file_id"), (F.col("id") % 2000).alias("line_no"), F.col("id").alias("version"), F.col("id").alias("amount"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        merged = merge_arrivals(str(tmp_path / "t"), lines.repartition(8), ["file_id", "line_no"], "version", "amount")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert merged.agg(F.count("*"), F.min("version"), F.max("first_amount"), F.min("version_count")).first()[:] == (2000, 2000, 1999, 2)
    assert 1 < len(list((tmp_path / "t" / "lines").glob("*/*/*.parquet"))) <= 4
