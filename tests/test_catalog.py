"""The written upload catalog, profiles without distinct counts, and clean-up of spaced amounts."""

import os

import pytest

from ledgerlens.operators import normalize as N
from ledgerlens.operators import profile as P
from ledgerlens.operators import usage as U
from ledgerlens.plans.catalog import register_upload_profiles_job
from ledgerlens.plans.ledger_jobs import ingest_ledger, raw_ledger
from ledgerlens.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def base(tables_root):
    return os.path.join(tables_root, "sf0.001")


def test_usage_reports_read_the_written_catalog(spark, base, tmp_path):
    result = register_upload_profiles_job(spark, base, str(tmp_path))
    written = read_table(spark, str(tmp_path), "file_uploads").cache()
    assert result.count() == written.count() == read_table(spark, base, "file_uploads").count()

    ledger = raw_ledger(spark, base)
    counts = {r.file_id: r["count"] for r in ledger.groupBy("file_id").count().collect()}
    repeats = {r.file_id for r in P.duplicate_rows(ledger).where("duplicate_rows > 0").collect()}
    upload = ledger.join(written, "file_id").agg({"file_id": "min"}).first()[0]
    one = written.where(written.file_id == upload)
    stats = U.schema_stats(one).first()
    assert (stats.total_rows, stats.total_columns) == (counts[upload], 11)
    assert U.quality_insights(one).first().has_duplicates == (upload in repeats)

    ingest_ledger(spark, base, str(tmp_path / "ingest"))
    ingested = spark.read.schema(written.schema).parquet(str(tmp_path / "ingest" / "catalog"))
    assert _rows(ingested.select("file_id", "schema")) == _rows(written.select("file_id", "schema"))


def test_column_checks_need_no_distinct_counts(spark, base):
    ledger = raw_ledger(spark, base)
    full, quick = P.column_stats(ledger).cache(), P.column_stats(ledger, distinct=False).cache()
    for check in (P.detect_date_columns, P.detect_numeric_columns, P.detect_currency_columns, P.sparse_columns, P.numeric_text_columns, P.suggest_normalizations):
        assert _rows(check(quick)) == _rows(check(full))


def test_space_between_symbol_and_amount(spark):
    amounts = spark.createDataFrame([("$ 5",), (" € 1,234.5 ",), ("5 USD",), (None,)], "v string")
    assert [r.v for r in N.currency_cleanup(amounts, ["v"]).collect()] == [5.0, 1234.5, None, None]
