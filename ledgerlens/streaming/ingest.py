"""Streaming ingest: normalize ledger files as they arrive and flag rows.

A file-source stream with a declared schema feeds the same normalization
as the batch ingest, plus row-local flags, into a Parquet sink. The sink's
commit log and the checkpoint make the pipeline exactly-once: a job
stopped at any point and restarted from its checkpoint neither loses nor
repeats an input row. Rules that need whole-table statistics (fills,
outlier fences, z-scores) have no meaning on an unbounded stream and are
refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.normalize import normalize_ledger
from ledgerlens.plans import rules as R
from ledgerlens.sources.tables import LEDGER_SCHEMA, table_path

# Row-local flags added to every arriving ledger line.
STREAM_FLAGS = [
    R.rule("high_amount", "flag", "threshold", {"column": "amount", "threshold": 5000, "operator": ">", "flag_name": "high_amount_flag"}),
    R.rule("memo_ref_flag", "flag", "pattern", {"column": "memo", "pattern": "^Ref [0-9]+", "pattern_type": "regex"}),
]

# Rule kinds that read the whole table and so cannot run on a stream.
TABLE_WIDE_RULES = {"outlier", "summary_stats", "time_series", "group_by", "fill_mean", "fill_mode", "remove_outliers", "drop_missing"}


class TableWideRuleError(ValueError):
    """A rule that needs whole-table statistics was given to a stream."""


def check_stream_rules(rules: list[dict]) -> None:
    for r in rules:
        if r["type"] in TABLE_WIDE_RULES or r["family"] not in ("flag", "normalization"):
            raise TableWideRuleError(f"rule {r['name']!r} ({r['type']}) needs the whole table and cannot run on a stream")
        R.check_rule(r)


def normalized_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType = LEDGER_SCHEMA,
    rules: list[dict] | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """The normalized, flagged view of ledger files arriving in folder `source`.

    `file_glob` restricts the stream to matching file names, so one landing
    folder can receive several kinds of files.
    """
    rules = STREAM_FLAGS if rules is None else rules
    check_stream_rules(rules)
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    normalized = normalize_ledger(stream)
    for r in rules:
        if r["family"] == "normalization":
            normalized = R.apply_normalization(normalized, r)
    return R.add_flags(normalized, [r for r in rules if r["family"] == "flag"])


def start_ingest(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    rules: list[dict] | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Start the stream into a checkpointed Parquet sink."""
    df = normalized_stream(spark, source, rules=rules, max_files_per_trigger=max_files_per_trigger, file_glob=file_glob)
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


def run_ingest(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    rules: list[dict] | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Process every file available now, then return the sink's content."""
    q = start_ingest(spark, source, sink, checkpoint, rules, True, max_files_per_trigger, file_glob)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return spark.read.schema(normalized_stream(spark, source, rules=rules).schema).parquet(sink)


def stream_ingest_ledger(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the ledger table, one file or a folder of files, into a flagged Parquet sink."""
    from ledgerlens.session import new_output_dir

    out = out_dir or new_output_dir(spark, "stream_ingest_ledger")
    # A pattern, since a stream takes a plain path for a folder.
    return run_ingest(spark, table_path(base_dir, "ledger_entries").replace(".parquet", "[.]parquet"), f"{out}/sink", f"{out}/checkpoint")
