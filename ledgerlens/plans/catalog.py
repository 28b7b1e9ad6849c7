"""Merging ingest results into the upload catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.profile import PROFILE_COLUMNS, column_stats, duplicate_rows, inferred_type_col
from ledgerlens.session import new_output_dir
from ledgerlens.sources.tables import read_table, table_path

CATALOG_RESULT_COLUMNS = ["file_id", "total_rows", "total_columns", "is_processed", "is_normalized", "is_aggregated"]


def describe_columns(ledger: DataFrame, key: str = "file_id") -> DataFrame:
    """The column profile of each upload with the type that each column's values have."""
    return column_stats(ledger, key).select(key, "column_name", *PROFILE_COLUMNS, inferred_type_col().alias("inferred_type"))


def upload_profiles(columns: DataFrame, duplicates: DataFrame, key: str = "file_id") -> DataFrame:
    """One JSON text (`profile`) for each upload, as the usage reports read it.

    `columns` comes from `describe_columns`, `duplicates` from `duplicate_rows`.
    The text holds total_rows, total_columns, column_types (by column), issues
    (null_columns: columns that are null in over half of the rows, and
    duplicate_rows) and columns (figures by column).
    """

    def by_column(value: Column) -> Column:
        return F.map_from_entries(F.sort_array(F.collect_list(F.struct("column_name", value.alias("value")))))

    sparse = F.when(2 * F.col("null_count") > F.col("total_rows"), F.col("column_name"))
    described = columns.groupBy(key).agg(
        F.max("total_rows").alias("total_rows"),
        F.max("total_columns").alias("total_columns"),
        by_column(F.col("inferred_type")).alias("column_types"),
        F.sort_array(F.collect_list(sparse)).alias("null_columns"),
        by_column(F.struct("distinct_count", "null_count", "null_percentage")).alias("columns"),
    )
    issues = F.struct("null_columns", "duplicate_rows").alias("issues")
    text = F.to_json(F.struct("total_rows", "total_columns", "column_types", issues, "columns"))
    return described.join(duplicates, key).select(key, text.alias("profile"))


def register_upload_profiles(catalog: DataFrame, ledger: DataFrame, profile: DataFrame | None = None, key: str = "file_id") -> DataFrame:
    """Upsert row/column totals, lifecycle flags and profile JSON by upload.

    For uploads with ledger rows: total_rows is the row count, total_columns
    the number of ledger columns other than the key, processed and
    normalized become true, and `schema` holds the upload's JSON text from
    `upload_profiles` when `profile` is given. Other uploads keep their values;
    ledger rows of unknown uploads are ignored. The merge is a left join
    of the catalog to per-upload aggregates, so running it again on its
    own output changes nothing.
    """
    ncols = len([c for c in ledger.columns if c != key])
    counts = ledger.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    if profile is None:
        counts = counts.withColumn("profile", F.lit(None).cast("string"))
    else:
        counts = counts.join(profile.select(key, "profile"), key, "left")
    merged = catalog.join(counts, key, "left")
    hit = F.col("_rows").isNotNull()
    replace = {
        "total_rows": F.when(hit, F.col("_rows")).otherwise(F.col("total_rows")).cast("bigint"),
        "total_columns": F.when(hit, F.lit(ncols)).otherwise(F.col("total_columns")).cast("int"),
        "is_processed": F.when(hit, F.lit(True)).otherwise(F.col("is_processed")),
        "is_normalized": F.when(hit, F.lit(True)).otherwise(F.col("is_normalized")),
        "schema": F.when(hit & F.col("profile").isNotNull(), F.col("profile")).otherwise(F.col("schema")),
    }
    return merged.select(*[replace[c].alias(c) if c in replace else F.col(c) for c in catalog.columns])


def register_upload_profiles_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the ledger's per-upload totals and profiles into the catalog.

    The merged catalog is written as `file_uploads.parquet` under `out_dir` (a
    fresh folder in the shared work area by default), where other jobs can read
    it as they read the original. Returns the written totals and flags.
    """
    out = out_dir or new_output_dir(spark, "upload_catalog")
    ledger = read_table(spark, base_dir, "ledger_entries")
    profiles = upload_profiles(describe_columns(ledger), duplicate_rows(ledger))
    merged = register_upload_profiles(read_table(spark, base_dir, "file_uploads"), ledger, profiles)
    merged.write.parquet(table_path(out, "file_uploads"))
    return read_table(spark, out, "file_uploads").select(*CATALOG_RESULT_COLUMNS)
