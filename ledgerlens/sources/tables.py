"""Declared schemas of the service's tables and a reader for them.

Tables are Parquet files or folders named `<table>.parquet` under a base
folder. Reading with a declared schema keeps the plan stable and lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("txn_id", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("memo", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

FILE_UPLOADS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("original_filename", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("file_type", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("total_columns", T.IntegerType()),
        T.StructField("is_processed", T.BooleanType()),
        T.StructField("is_normalized", T.BooleanType()),
        T.StructField("is_aggregated", T.BooleanType()),
        T.StructField("upload_timestamp", T.TimestampNTZType()),
        T.StructField("processed_timestamp", T.TimestampNTZType()),
        T.StructField("normalization_log", T.StringType()),
        T.StructField("aggregation_config", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("category", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

PROCESSING_LOGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("file_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("operation_type", T.StringType()),
        T.StructField("operation_status", T.StringType()),
        T.StructField("operation_details", T.StringType()),
        T.StructField("input_data", T.StringType()),
        T.StructField("output_data", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("processing_time_ms", T.LongType()),
        T.StructField("rows_processed", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("completed_at", T.TimestampNTZType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {
    "ledger_entries": LEDGER_SCHEMA,
    "file_uploads": FILE_UPLOADS_SCHEMA,
    "processing_logs": PROCESSING_LOGS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read `<base_dir>/<name>.parquet`, with its declared schema when known."""
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
