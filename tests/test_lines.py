"""Ledger lines that count once: merging, balances and repeated bookings."""

import datetime as dt
import random

import pytest
from compare import assert_same_rows, data_dir, duck
from pyspark.sql import functions as F

from ledgerlens.operators.aggregate import resample_instants
from ledgerlens.operators.running import running_total
from ledgerlens.operators.versions import latest_lines, merge_arrivals
from ledgerlens.plans import ledger_jobs, line_jobs
from ledgerlens.plans import line_sql as Q
from ledgerlens.plans.ledger_jobs import normalized_ledger

CASES = {
    "current_ledger": (line_jobs.current_ledger, Q.CURRENT_LEDGER_SQL),
    "account_balances": (line_jobs.account_balances, Q.ACCOUNT_BALANCES_SQL),
    "repeated_bookings": (line_jobs.repeated_bookings, Q.REPEATED_BOOKINGS_SQL),
    "resample_quarter_hours": (ledger_jobs.resample_quarter_hours, Q.RESAMPLE_QUARTER_HOURS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir(folder)), duck(data_dir(folder), sql))


def test_batches_give_the_same_table_as_one_merge(spark, tmp_path):
    rows = normalized_ledger(spark, data_dir("sf0.001"))
    key = (["file_id", "line_no"], "loaded_at", "amount")
    expected = sorted(latest_lines(rows, *key).collect(), key=str)
    late_first = [rows.where(F.crc32("txn_id") % 3 == i) for i in (2, 0, 1)] + [rows.where("txn_id is null")]
    for batch in [*late_first, late_first[0], rows.limit(0)]:
        merged = merge_arrivals(str(tmp_path / "table"), batch, *key)
    assert sorted(merged.collect(), key=str) == expected
    assert merge_arrivals(str(tmp_path / "empty"), rows.limit(0), *key).count() == 0


def test_a_merge_that_failed_before_its_end_changes_nothing(spark, tmp_path):
    # Lines made up for the test; the second folder is what a lost job leaves behind.
    schema, key, table = "u string, n int, t int, v string", (["u", "n"], "t", "v"), str(tmp_path)
    merge_arrivals(table, spark.createDataFrame([("a", 1, 5, "x"), ("a", 1, 5, "x")], schema), *key)
    spark.createDataFrame([("a", 1, 9, "lost")], schema).write.parquet(f"{table}/lines/unfinished")
    merged = merge_arrivals(table, spark.createDataFrame([("a", 1, 2, None), ("b", 1, 7, "y")], schema), *key)
    assert sorted(map(tuple, merged.collect())) == [("a", 1, 5, "x", 2, None), ("b", 1, 7, "y", 1, "y")]


def test_running_total_equals_a_plain_sum(spark):
    draw = random.Random(2)
    rows = [("big" if i % 3 else str(i % 7), draw.randrange(4000), draw.choice([None, 1, -5, 8])) for i in range(3000)]
    frame = spark.createDataFrame(rows, "g string, at int, v int")
    found = running_total(frame, ["g"], "at", "v", F.floor(F.col("at") / 100), "total").collect()
    assert len(found) == len(rows)
    for r in random.Random(3).sample(found, 200):
        assert r.total == sum(v or 0 for g, at, v in rows if g == r.g and at <= r.at)


def test_instants_fall_in_buckets_with_gaps_filled(spark):
    times = [dt.datetime(2025, 3, 1, 23, 14, 59, 999999), dt.datetime(2025, 3, 1, 23, 15), dt.datetime(2025, 3, 2, 0, 0), None]
    frame = spark.createDataFrame([(t, 1) for t in times], "t timestamp_ntz, v int")
    found = resample_instants(frame, "t", 15, {"n": F.count("*")}, {"n": 0}).orderBy("bucket_start").collect()
    assert [(r.bucket_start.strftime("%H:%M"), r.n) for r in found] == [("23:00", 1), ("23:15", 1), ("23:30", 0), ("23:45", 0), ("00:00", 1)]
    with pytest.raises(ValueError):
        resample_instants(frame, "t", 25, {}, {})
