"""Exact quantiles by selection agree with numpy on awkward inputs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.quantiles import exact_quantiles, group_medians

PROBS = [0.0, 0.25, 0.33, 0.5, 0.75, 1.0]


@pytest.mark.parametrize(
    "values",
    [
        [1.0, 2.0, 3.0, 10.0],
        [5.0] * 5000,
        [float(i % 7) for i in range(30001)],
        [random.Random(3).gauss(0, 1e6) for _ in range(60000)] + [None, float("nan")],
        [7.0],
    ],
)
def test_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    clean = np.array([v for v in values if v is not None and v == v])
    want = [float(np.quantile(clean, p)) for p in PROBS]
    got = exact_quantiles(df, "v", PROBS, accuracy=1000)
    assert got == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_empty_column(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(df, "v", [0.5]) == [None]


@pytest.mark.parametrize("value", ["id * 7919 % 100003 / 8", "if(id % 3 = 0, 1, 2)", "if(id % 5 = 0, null, id % 4)", "if(id % 2 = 0, -1.5, 4)"])
def test_group_medians_with_one_large_group(spark, value):
    # Group 0 has most of the rows; the others have one to a hundred; some rows have no group.
    rows = spark.range(60_000).selectExpr("if(id < 50000, 0, if(id % 17 = 0, null, int(sqrt(id - 50000)))) as k", f"cast({value} as double) as v").cache()
    expected = {r.k: r.m for r in rows.groupBy("k").agg(F.median("v").alias("m")).where("m is not null").collect()}
    assert {r.k: r.m for r in group_medians(rows, ["k"], "v", "m").collect()} == expected
