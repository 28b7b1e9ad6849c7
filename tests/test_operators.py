"""Small hand-built inputs for the operators' edge cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.functions.roles import role_of
from ledgerlens.operators import aggregate as A
from ledgerlens.operators import clean as C
from ledgerlens.operators import flags as FL
from ledgerlens.operators import normalize as N
from ledgerlens.operators.ordering import row_index


def _col(spark, values, name="v", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_parse_amount(spark):
    df = _col(spark, ["$1,234.50", "-€5", "(5)", "12d", None, "  7 ", "12.00 USD", "1e3", "NaN", "", "₹.5"])
    got = [r[0] for r in df.select(X.parse_amount("v")).collect()]
    assert got == [1234.5, -5.0, None, None, None, 7.0, None, 1000.0, None, None, 0.5]


def test_currency_cleanup_symbols_are_literal(spark):
    df = _col(spark, ["$5", "5$", "x5"])
    got = [r[0] for r in N.currency_cleanup(df, ["v"], ["$", "x"]).collect()]
    assert got == [5.0, 5.0, 5.0]


def test_txn_type(spark):
    df = _col(spark, ["CR", " DR\t", "cr", None, "FEE", "C", "D "])
    got = [r[0] for r in df.select(X.normalize_txn_type("v")).collect()]
    assert got == ["Credit", "Debit", "cr", None, "FEE", "Credit", "Debit"]


def test_snake_case_names():
    assert [X.snake_case(n) for n in ["TxnId", "Transaction Date", "cr-dr-flag", "Customer ID", "amount"]] == [
        "txn_id",
        "transaction_date",
        "cr_dr_flag",
        "customer_id",
        "amount",
    ]


def test_snake_case_column_matches_python(spark):
    names = ["TxnId", "Transaction Date", "cr-dr-flag", "Customer ID", "HTTPStatus", "a--b  c", "value2Date"]
    got = [r[0] for r in _col(spark, names).select(X.snake_case_col(F.col("v"))).collect()]
    assert got == [X.snake_case(n) for n in names]


def test_snake_case_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "`TxnId` int, `txn_id` int")
    with pytest.raises(ValueError):
        N.snake_case_columns(df)


def test_dates(spark):
    vals = ["2024-01-05", "1/5/2024", "02/30/2024", "13/5/2024", "2023-01", "05-Jan-2024", "1234", "1/5/24", "Mar 5, 2025", " 2025-05-27T01:52:39 ", None, ""]
    got = [r[0] for r in _col(spark, vals).select(X.iso_date("v")).collect()]
    assert got == ["2024-01-05", "2024-01-05", None, "2024-05-13", "2023-01-01", "2024-01-05", None, None, "2025-03-05", "2025-05-27", None, None]
    ts = _col(spark, ["2025-05-27 1:2:3"]).select(X.parse_timestamp("v")).first()[0]
    assert ts == dt.datetime(2025, 5, 27, 1, 2, 3)


def test_strftime_formats(spark):
    df = _col(spark, ["2025-03-07T09:05:01", "bad"])
    got = df.select(
        X.format_dates("v", "%d/%m/%Y").alias("a"),
        X.format_dates("v", "%b %Y").alias("b"),
        X.format_dates("v", "%Y-%m-%d at %H:%M:%S, 100%%").alias("c"),
    ).collect()
    assert tuple(got[0]) == ("07/03/2025", "Mar 2025", "2025-03-07 at 09:05:01, 100%")
    assert tuple(got[1]) == (None, None, None)
    with pytest.raises(ValueError):
        X.strftime_to_spark("%Q")


def test_roles():
    assert [role_of(n) for n in ["value_date", "account_type", "txn_amt", "user_id", "updated_by", "memo"]] == [
        "date",
        "type",
        "amount",
        "account",
        "date",
        None,
    ]


def test_boolean_conversion(spark):
    df = _col(spark, [0, 2, None, -1], "v", "bigint")
    assert [r[0] for r in N.to_boolean(df, "v").collect()] == [False, True, None, True]
    df = _col(spark, ["False", "true", "nan", "0.0", None])
    assert [r[0] for r in N.to_boolean(df, "v").collect()] == [False, True, None, False, None]


def test_fill_mode_ties_take_smallest(spark):
    df = _col(spark, ["b", "a", "c", None, "b", "a"])
    assert sorted(r[0] for r in C.fill_mode(df, ["v"]).collect()) == ["a", "a", "a", "b", "b", "c"]
    empty = _col(spark, [None, None])
    assert [r[0] for r in C.fill_mode(empty, ["v"]).collect()] == [None, None]


def test_remove_outliers_is_sequential(spark):
    rows = [(1, 10), (2, 11), (3, 12), (4, 13), (5, 20), (100, 30)]
    df = spark.createDataFrame(rows, "a bigint, b bigint")
    assert C.remove_outliers(df, ["a", "b"]).count() == 4


def test_summary_and_iqr(spark):
    df = _col(spark, [1.0, 2.0, 3.0, 10.0], "x", "double")
    s = A.summary_stats(df, ["x"]).first()
    assert (s["q25"], s["median"], s["q75"]) == (1.75, 2.5, 4.75)
    assert math.isclose(s["std"], 4.0825, rel_tol=1e-4)
    flagged = [r["o"] for r in FL.flag_iqr(df, "x", "o").orderBy("x").collect()]
    assert flagged == [False, False, False, True]


def test_financial_stats(spark):
    df = _col(spark, [-5.0, 0.0, 2.0, 3.0, None], "amount", "double")
    r = A.financial_stats(df).first()
    assert tuple(r) == (0.0, 5.0, -5.0, 2, 1, 1)


def test_resample_month_and_week(spark):
    rows = [(dt.date(2024, 1, 7), 10.0), (dt.date(2024, 1, 8), 5.0), (dt.date(2024, 3, 15), 7.0)]
    df = spark.createDataFrame(rows, "d date, v double")
    m = A.resample(df, "d", "v", "M", "sum").orderBy("d").collect()
    assert [(r[0].isoformat(), r[1]) for r in m] == [("2024-01-31", 15.0), ("2024-02-29", 0.0), ("2024-03-31", 7.0)]
    mean = A.resample(df, "d", "v", "M", "mean").orderBy("d").collect()
    assert [r[1] for r in mean] == [7.5, None, 7.0]
    w = A.resample(df, "d", "v", "W", "sum").orderBy("d").collect()
    assert len(w) == 11 and w[0][0] == dt.date(2024, 1, 7) and w[-1][0] == dt.date(2024, 3, 17)
    assert [r[1] for r in w[:2]] == [10.0, 5.0]


def test_first_and_last_keep_nulls(spark):
    df = spark.createDataFrame([("g", 1, None), ("g", 2, 5.0)], "g string, o int, v double")
    r = A.group_by_multi(df, ["g"], {"v": ["first", "last", "count"]}, order_by=["o"]).first()
    assert (r["v_first"], r["v_last"], r["v_count"]) == (None, 5.0, 1)


def test_unknown_function_raises(spark):
    df = _col(spark, [1.0], "v", "double")
    with pytest.raises(ValueError):
        A.group_by_multi(df, ["v"], {"v": ["p99"]})


def test_threshold_flag(spark):
    df = _col(spark, [5000.0, 5000.01, float("nan"), None], "amount", "double")
    got = [r["f"] for r in FL.flag_threshold(df, "amount", 5000, ">", "f").collect()]
    assert got == [False, True, False, False]
    with pytest.raises(ValueError):
        FL.flag_threshold(df, "amount", 1, "<>", "f")


def test_zscore_zero_variance(spark):
    df = _col(spark, [3.0, 3.0, None], "x", "double")
    assert [r["z"] for r in FL.flag_zscore(df, "x", "z").collect()] == [False, False, False]


def test_text_filter_is_case_insensitive(spark):
    df = spark.createDataFrame([("EUROPE", "Kay"), ("asia", "ka"), (None, "ka"), ("Europe ", None)], "region string, memo string")
    a = sorted(tuple(r) for r in FL.text_filter(df, {"region": "europe", "memo": "KA", "account": ""}).collect())
    b = sorted(tuple(r) for r in FL.text_filter(df, {"region": "EuRoPe", "memo": "ka"}).collect())
    assert a == b == [("EUROPE", "Kay")]


def test_pivot_fills_missing_cells(spark):
    df = spark.createDataFrame([("a", 1, 2.0), ("a", 2, None), ("b", 1, 1.0), (None, 1, 9.0)], "r string, k int, v double")
    got = sorted(tuple(r) for r in A.pivot(df, "r", "k", "v", "sum", 0.0, keys=[1, 2]).collect())
    assert got == [("a", 2.0, 0.0), ("b", 1.0, 0.0)]
    discovered = A.pivot(df, "r", "k", "v", "count", 0)
    assert discovered.columns == ["r", "v_1", "v_2"]


def test_row_index_spans_chunks(spark):
    rows = [("f", i // 2, i) for i in range(40)] + [("g", 3, 0)]
    df = spark.createDataFrame(rows, "g string, line bigint, t int")
    out = row_index(df, "g", ["line", "t"], chunk_size=4).orderBy("g", "row_index").collect()
    assert [r["row_index"] for r in out if r["g"] == "f"] == list(range(40))
    assert [r["t"] for r in out if r["g"] == "f"] == list(range(40))


def test_iso_dates_strict_per_group(spark):
    rows = [("u1", "2024-01-05"), ("u1", "1/5/2024"), ("u2", "2024-01-05"), ("u2", "bad"), ("u2", None)]
    df = spark.createDataFrame(rows, "file_id string, d string")
    got = sorted((tuple(r) for r in N.iso_dates_strict(df, "d", ["file_id"]).collect()), key=repr)
    assert got == sorted(
        [
            ("u1", "2024-01-05", False),
            ("u1", "2024-01-05", False),
            ("u2", None, True),
            ("u2", "2024-01-05", True),
            ("u2", "bad", True),
        ],
        key=repr,
    )


def test_leading_number(spark):
    got = [r[0] for r in _col(spark, ["12.00 USD", "$5", "1.2.3", None, "  -3e2x", "0.0", ".5"]).select(X.leading_number("v")).collect()]
    assert got == [12.0, 0.0, 1.2, 0.0, -300.0, 0.0, 0.5]
