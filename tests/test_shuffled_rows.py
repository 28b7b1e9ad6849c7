"""What is shuffled must not grow with long texts or with values that nobody asks for."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import profile as P
from ledgerlens.operators.quantiles import group_quantiles


@pytest.fixture
def shuffled(spark):
    """Collects a table and tells its rows and the sum of a figure over all of its shuffles."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")

    def total(plan, figure):
        children = plan.children()
        own = plan.metrics().apply(figure).value() if plan.nodeName() == "Exchange" else 0
        return own + sum(total(children.apply(i), figure) for i in range(children.size()))

    def run(df, figure="shuffleRecordsWritten"):
        rows = df.collect()
        return rows, total(df._jdf.queryExecution().executedPlan(), figure)

    yield run
    spark.conf.set("spark.sql.adaptive.enabled", before)


def test_repeated_rows_are_counted_without_shuffling_their_texts(spark, shuffled):
    long = spark.range(1000).select(F.lit("f").alias("file_id"), F.col("id").alias("n"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 20).alias("memo"))
    rows, size = shuffled(P.duplicate_rows(long.union(long.where("n < 10"))), "dataSize")
    assert [tuple(r) for r in rows] == [("f", 10)]
    assert size < 1000 * 200


def test_repeated_rows_tell_nulls_apart_by_column(spark):
    rows = spark.createDataFrame([("f", "x", None), ("f", None, "x"), ("f", None, None), ("f", None, None), ("f", "", None)], "file_id string, a string, b string")
    assert P.duplicate_rows(rows).first().duplicate_rows == 1


def test_quartiles_of_small_groups_shuffle_no_single_values(spark, shuffled):
    values = spark.range(2000).select(F.lit("f").alias("file_id"), (F.col("id") * 1.5).alias("x")).coalesce(2)
    rows, records = shuffled(group_quantiles(values, ["file_id"], "x", {"low": 0.25, "high": 0.75}))
    assert [tuple(r) for r in rows] == [("f", 749.625, 2248.875)]
    assert records < 20


def test_types_are_inferred_without_shuffling_numbers_and_times(spark, shuffled):
    rows = spark.range(2000).select(F.lit("f").alias("file_id"), "id", F.timestamp_seconds("id").alias("at"), (F.col("id") % 3).cast("string").alias("code"), (F.col("id") % 60 + F.lit(0)).alias("n")).coalesce(2)
    found, records = shuffled(P.infer_types(P.column_stats(rows, distinct="untyped")))
    assert {r.column_name: r.inferred_type for r in found} == {"id": "numeric", "at": "datetime", "code": "numeric", "n": "numeric"}
    assert records < 100
    assert {tuple(r) for r in P.infer_types(P.column_stats(rows)).collect()} == {tuple(r) for r in found}
