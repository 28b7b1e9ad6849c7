"""Quantiles, medians and distinct counts of many groups, one of which holds most rows."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import aggregate as A
from ledgerlens.operators import profile as P
from ledgerlens.operators.quantiles import group_quantiles


@pytest.fixture(scope="module")
def uploads(spark):
    """Upload 0 has most rows; others have 1 to 141; some rows have no upload."""
    upload = "if(id < 50000, 0, if(id % 17 = 0, null, int(sqrt(id - 50000))))"
    return spark.range(60_000).selectExpr(f"{upload} as upload", "id % 3 as kind", "cast(id * 7919 % 100003 / 8 as double) as price", "if(id % 5 = 0, null, id % 4 + 500 * int(id % 900 = 1)) as size").cache()


@pytest.mark.parametrize("column", ["price", "size"])
def test_group_quantiles_equal_percentile(uploads, column):
    probs = {"low": 0.0, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99, "high": 1.0}
    expected = uploads.where(F.col(column).isNotNull()).groupBy("upload").agg(F.percentile(column, list(probs.values())).alias("q")).collect()
    got = {r.upload: [r[name] for name in probs] for r in group_quantiles(uploads, ["upload"], column, probs).collect()}
    assert got.keys() == {r.upload for r in expected}
    assert all(got[r.upload] == pytest.approx(r.q, rel=1e-12) for r in expected)


def test_outliers_equal_fences_by_percentile(uploads):
    fences = uploads.groupBy("upload").agg(F.percentile("size", [0.25, 0.75]).alias("q")).collect()
    quartiles = {r.upload: r.q for r in fences if r.q}
    expected = {}
    for r in uploads.where("size is not null").collect():
        low, high = quartiles[r.upload]
        if not low - 1.5 * (high - low) <= r["size"] <= high + 1.5 * (high - low):
            expected[r.upload] = expected.get(r.upload, 0) + 1
    got = P.outlier_counts(uploads.select("upload", "size"), "upload").collect()
    assert expected and {r.upload: r.outliers for r in got} == expected


def test_median_by_group_and_pivot(uploads):
    plain = uploads.where("upload is not null").groupBy("upload")
    got = A.group_by(uploads, ["upload"], ["price", "size"], {"price": "median", "size": "max"})
    assert got.columns == ["upload", "price", "size"]
    assert sorted(got.collect()) == sorted(plain.agg(F.median("price"), F.max("size")).collect())
    got = A.pivot(uploads, "upload", "kind", "price", "median", fill_value=-1)
    cells = [F.coalesce(F.median(F.when(F.col("kind") == k, F.col("price"))), F.lit(-1)) for k in range(3)]
    assert got.columns == ["upload", "price_0", "price_1", "price_2"]
    assert sorted(got.collect()) == sorted(plain.agg(*cells).collect())


def test_few_distinct_values_are_counted_exactly(spark):
    rows = spark.range(200_000).repartition(7).selectExpr("id", "explode(array(1, 2, 49, 50, 51, 127, 128, 5000, 90000)) as n")
    got = rows.groupBy("n").agg(P.few_distinct(F.when(F.col("id") % F.col("n") != 0, (F.col("id") % F.col("n")).cast("string"))).alias("found")).collect()
    for r in got:
        assert r.found == r.n - 1 if r.n - 1 <= P.CATEGORICAL_LIMIT else r.found > P.CATEGORICAL_LIMIT
    blank = spark.createDataFrame([("",), ("a",), (None,)], "v string")
    assert blank.agg(P.few_distinct(F.col("v"))).first()[0] == 2
