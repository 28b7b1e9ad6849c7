"""Round trips, streaming restarts, approximate variants and idempotent merges."""

import datetime as dt
import os
import tempfile

import pytest
from compare import assert_same_rows, data_dir
from pyspark.sql import functions as F

from ledgerlens.operators import aggregate as A
from ledgerlens.operators import profile as P
from ledgerlens.plans import catalog
from ledgerlens.plans import ledger_jobs as L
from ledgerlens.sources import file_rows as FR
from ledgerlens.sources import workbooks as WB
from ledgerlens.sources.tables import LEDGER_SCHEMA
from ledgerlens.streaming import ingest as SI


def _same(df1, df2):
    assert_same_rows(df1, df2.toPandas())


def test_workbook_codec_round_trip():
    # Made-up cells for the test, including XML-hostile text.
    rows = [(1, "a<b>&\"c\"", None, 2.5, True), (2, "tab\there\x0b", "é", -1.0, False)]
    header, found = FR.read_workbook(WB.workbook_bytes(["n", "s", "t", "x", "b"], rows))
    back = list(found)
    assert header == ["n", "s", "t", "x", "b"]
    assert back == [["1", "a<b>&\"c\"", None, "2.5", "true"], ["2", "tab\there\x0b", "é", "-1.0", "false"]]


def test_export_and_scan_workbooks(spark):
    out = tempfile.mkdtemp(prefix="wb-")
    df = spark.createDataFrame(
        [("u1", 2, "b"), ("u1", 1, "a"), ("u2", 1, None), ("u3", 1, "x"), ("u3", 2, "y"), ("u3", 3, "z")],
        "file_id string, line_no bigint, memo string",
    )
    manifest = {r.file_id: (r.rows_written, r.status) for r in WB.export_workbooks(df, "file_id", ["line_no"], out, max_rows=2).collect()}
    assert manifest == {"u1": (2, "written"), "u2": (1, "written"), "u3": (0, "too_many_rows")}
    cells = FR.row_cells(FR.workbook_rows(FR.read_folder(spark, out))).collect()
    u1 = sorted((r.row_number, r.column_name, r.value) for r in cells if r.source_id.endswith("u1.xlsx"))
    assert u1 == [(1, "file_id", "u1"), (1, "line_no", "1"), (1, "memo", "a"), (2, "file_id", "u1"), (2, "line_no", "2"), (2, "memo", "b")]
    assert not [r for r in cells if r.source_id.endswith("u3.xlsx")]


def _ledger_rows(n0, n):
    # Made-up ledger lines for the test.
    return [
        ("up1", i, f"TXN{i:010d}", "ACC-00000001", 7, "03/06/2025", "$6,000.00" if i % 3 == 0 else " 12 ", " CR", "Europe", 1, "Ref 12" if i % 2 else None, dt.datetime(2025, 1, 1, 0, 0, i % 60))
        for i in range(n0, n0 + n)
    ]


def test_stream_restart_adds_no_duplicates(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    land, sink, ckpt = (os.path.join(root, x) for x in ("landing", "sink", "checkpoint"))
    spark.createDataFrame(_ledger_rows(0, 5), LEDGER_SCHEMA).coalesce(1).write.parquet(os.path.join(land, "b1"))
    spark.createDataFrame(_ledger_rows(5, 5), LEDGER_SCHEMA).coalesce(1).write.parquet(os.path.join(land, "b2"))
    src = os.path.join(land, "*")
    first = SI.run_ingest(spark, src, sink, ckpt, max_files_per_trigger=1, file_glob="*.parquet")
    assert first.count() == 10
    spark.createDataFrame(_ledger_rows(10, 4), LEDGER_SCHEMA).coalesce(1).write.parquet(os.path.join(land, "b3"))
    again = SI.run_ingest(spark, src, sink, ckpt, file_glob="*.parquet")
    assert again.count() == 14
    assert SI.run_ingest(spark, src, sink, ckpt, file_glob="*.parquet").count() == 14
    row = again.filter("line_no = 3").first()
    assert (row.amount, row.transaction_type, row.transaction_date, row.high_amount_flag, row.memo_ref_flag) == (6000.0, "Credit", "2025-03-06", True, True)


def test_stream_refuses_table_wide_rules(spark):
    from ledgerlens.plans.rules import rule

    with pytest.raises(SI.TableWideRuleError):
        SI.normalized_stream(spark, "/nonexistent", rules=[rule("o", "flag", "outlier", {"column": "amount"})])


def _rank_ok(values, q, got, tol):
    n = len(values)
    lo = sum(1 for v in values if v < got)
    hi = sum(1 for v in values if v <= got)
    target = q * n
    return lo - tol * n <= target <= hi + tol * n


def test_summary_stats_approx_ranks(spark):
    base = data_dir("sf0.01")
    exact = {r.column_name: r for r in L.summary_stats(spark, base).collect()}
    approx = {r.column_name: r for r in L.summary_stats_approx(spark, base).collect()}
    led = L.normalized_ledger(spark, base)
    for col in exact:
        values = sorted(r[0] for r in led.select(F.col(col).cast("double")).dropna().collect())
        for q, name in [(0.25, "q25"), (0.5, "median"), (0.75, "q75")]:
            assert _rank_ok(values, q, approx[col][name], 0.001 + 1.0 / len(values)), (col, name)
        for name in ["count", "null_count", "null_percentage", "min", "max"]:
            assert exact[col][name] == approx[col][name]


def test_flag_iqr_approx_agrees_away_from_fences(spark):
    base = data_dir("sf0.01")
    exact = {(r.file_id, r.line_no, r.loaded_at, r.amount): r.amount_outlier for r in L.flag_iqr(spark, base).collect()}
    approx = L.flag_iqr_approx(spark, base).collect()
    differ = [r.amount for r in approx if exact[(r.file_id, r.line_no, r.loaded_at, r.amount)] != r.amount_outlier]
    assert len(differ) <= 0.002 * len(approx) + 2


def test_profile_distinct_approx_within_five_percent(spark):
    base = data_dir("sf0.01")
    exact = {(r.file_id, r.column_name): r for r in P.profile_columns(L.raw_ledger(spark, base)).collect()}
    for r in P.profile_columns_approx(L.raw_ledger(spark, base)).collect():
        e = exact[(r.file_id, r.column_name)]
        assert abs(r.distinct_count - e.distinct_count) <= 0.05 * e.distinct_count
        assert (r.total_rows, r.null_count, r.null_percentage) == (e.total_rows, e.null_count, e.null_percentage)


def test_register_upload_profiles_is_idempotent(spark):
    base = data_dir("odd")
    cat = spark.read.parquet(f"{base}/file_uploads.parquet")
    led = L.raw_ledger(spark, base)
    once = catalog.register_upload_profiles(cat, led)
    twice = catalog.register_upload_profiles(once, led)
    _same(twice, once)


def test_resampled_sums_keep_the_total(spark):
    base = data_dir("odd")
    led = L.normalized_ledger(spark, base)
    total = led.filter(F.col("transaction_date").isNotNull()).agg(F.sum("amount")).first()[0]
    for freq in ["D", "W", "M", "Q", "Y"]:
        s = A.resample(led, "transaction_date", "amount", freq, "sum", iso_text=True).agg(F.sum("amount_sum")).first()[0]
        assert abs(s - total) < 1e-6 * max(1.0, abs(total))


def test_results_survive_repartitioning(spark):
    base = data_dir("odd")
    led = L.normalized_ledger(spark, base)
    a = A.transaction_summary(led)
    b = A.transaction_summary(led.repartition(7, "memo"))
    _same(a, b)
