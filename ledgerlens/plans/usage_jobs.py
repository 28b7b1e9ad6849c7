"""Usage analytics jobs over the upload catalog, logs and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import flags as FL
from ledgerlens.operators import usage as U
from ledgerlens.operators.aggregate import hourly_counts
from ledgerlens.sources.tables import read_table

# Reporting instant and windows used by the dashboard jobs.
AS_OF = "2026-06-01 00:00:00"


def _files(spark, base_dir):
    return read_table(spark, base_dir, "file_uploads")


def _logs(spark, base_dir):
    return read_table(spark, base_dir, "processing_logs")


def _sessions(spark, base_dir):
    return read_table(spark, base_dir, "user_sessions")


def _users(spark, base_dir):
    return U.all_users(_sessions(spark, base_dir), _files(spark, base_dir), _logs(spark, base_dir))


def usage_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.usage_overview(_files(spark, base_dir))


def size_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.size_stats(_files(spark, base_dir))


def file_type_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.file_type_distribution(_files(spark, base_dir))


def schema_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.schema_stats(_files(spark, base_dir))


def operation_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.operation_distribution(_logs(spark, base_dir))


def operation_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.operation_stats(_logs(spark, base_dir))


def throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.throughput(_logs(spark, base_dir))


def recent_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.recent_performance(_logs(spark, base_dir), _users(spark, base_dir), AS_OF, 7)


def weekly_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.weekly_trends(_files(spark, base_dir), _logs(spark, base_dir))


def success_rate_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.success_rate_trend(_logs(spark, base_dir))


def usage_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.usage_insights(_files(spark, base_dir), _logs(spark, base_dir), _users(spark, base_dir))


def quality_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.quality_insights(_files(spark, base_dir))


def recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.recommendations(_files(spark, base_dir), _logs(spark, base_dir), _users(spark, base_dir))


def active_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.active_sessions(_sessions(spark, base_dir))


def datasets_with_recent_ops(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.datasets_with_recent_ops(_files(spark, base_dir), _logs(spark, base_dir))


def dataset_operations(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.dataset_operations(_files(spark, base_dir), _logs(spark, base_dir))


def daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.daily_activity(_files(spark, base_dir), _logs(spark, base_dir), "2025-01-01", "2026-06-30")


def hourly_operations(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_counts(_logs(spark, base_dir), "created_at", "id_count")


def page_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.page_per_user(_files(spark, base_dir), 50, 0)


def recent_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.recent_activity(_logs(spark, base_dir), 10)


def scope_user_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """One user's operation logs in the 30 days up to the reporting instant."""
    logs = _logs(spark, base_dir)
    out = FL.scope(logs, "BWS2aMb2dd7pdMqpZflUZD0JbQFf", 30, AS_OF)
    return out.select("id", "file_id", "operation_type", "operation_status", "processing_time_ms", "rows_processed", "created_at")
