"""Quantiles of repeated values, odd CSV quoting, exports of empty text, and streams of one file or a folder."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.sources import sinks
from ledgerlens.sources.csv_text import split_fields, unquote
from ledgerlens.streaming.ingest import stream_ingest_ledger


@pytest.mark.parametrize(
    "value",
    [
        "if(id < 4999, 1, 2)",
        "id % 4 + 1",
        "if(id < 2500, 1, if(id < 7500, 2 + id / 1e6, 9))",
        "if(id < 2500, 3.5, 8.25)",
    ],
)
def test_quantiles_of_repeated_values(spark, value):
    df = spark.range(10_000).select(F.expr(value).cast("double").alias("v"))
    expected = df.agg(F.percentile("v", [0.25, 0.5, 0.75])).first()[0]
    assert exact_quantiles(df, "v", [0.25, 0.5, 0.75]) == pytest.approx(expected)


def test_csv_quotes_lose_no_text(spark):
    # Lines with deliberately odd quoting, made up for this test.
    lines = ['"ab"cd,e', '"abc,def', '"a ""b"" c",,"x"', 'a"b,c', f'"{"long, " * 170_000}",end', '"q""', "plain"]
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(F.transform(split_fields(F.col("line"), ","), unquote)).collect()
    csv.field_size_limit(10**8)
    assert [r[0] for r in got] == [next(csv.reader([x])) for x in lines]


def test_csv_export_keeps_empty_strings(spark, tmp_path):
    df = spark.createDataFrame([("a", ""), ("b", None), ("c", '""')], "k string, v string")
    sinks.write_csv(df, str(tmp_path / "out"))
    assert sorted(sinks.read_csv(spark, str(tmp_path / "out"), df.schema).collect()) == sorted(df.collect())


def test_stream_of_a_file_and_of_a_folder(spark, tables_root, tmp_path):
    base = os.path.join(tables_root, "sf0.001")
    table = spark.read.parquet(os.path.join(base, "ledger_entries.parquet"))
    table.repartition(3).write.parquet(str(tmp_path / "tables" / "ledger_entries.parquet"))
    one = stream_ingest_ledger(spark, base, str(tmp_path / "one"))
    many = stream_ingest_ledger(spark, str(tmp_path / "tables"), str(tmp_path / "many"))
    assert one.count() == table.count() and one.exceptAll(many).isEmpty()
