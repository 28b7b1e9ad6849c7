"""Usage analytics over the upload catalog, operation logs and sessions.

Every report is computed for all users at once with group-bys on
`user_id`; per-user top-k selections use ranked windows whose filter is
planned as a group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import mib
from ledgerlens.operators.quantiles import with_medians

# Operation names folded together before counting: upload variants become
# upload, normalization becomes normalize, aggregation becomes aggregate.
OPERATION_ALIASES = {
    "file_upload": "upload",
    "api_upload": "upload",
    "url_upload": "upload",
    "json_upload": "upload",
    "normalization": "normalize",
    "aggregation": "aggregate",
}

FAILED_STATUSES = ["failed", "error"]

# Mean upload size above which a user is told their files are large (50 MiB).
LARGE_FILE_BYTES = 52428800


def fold_operation(c: Column) -> Column:
    m = F.create_map(*[x for k, v in OPERATION_ALIASES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, c), c)


def is_true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def usage_overview(files: DataFrame) -> DataFrame:
    return files.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_files"),
        F.round(F.coalesce(F.sum(mib("file_size")), F.lit(0.0)), 2).alias("total_size_mb"),
        F.count_if(~is_true(F.col("is_processed"))).alias("uploaded"),
        F.count_if(is_true(F.col("is_processed"))).alias("processed"),
        F.count_if(is_true(F.col("is_normalized"))).alias("normalized"),
        F.count_if(is_true(F.col("is_aggregated"))).alias("aggregated"),
    )


def size_stats(files: DataFrame) -> DataFrame:
    s = mib("file_size")
    sizes = files.groupBy("user_id").agg(
        F.sum(s).alias("total_mb"),
        F.avg(s).alias("mean_mb"),
        F.max(s).alias("max_mb"),
        F.min(s).alias("min_mb"),
    )
    sizes = with_medians(sizes, files, ["user_id"], {"median_mb": s})
    return sizes.select("user_id", "total_mb", "mean_mb", "median_mb", "max_mb", "min_mb")


def file_type_distribution(files: DataFrame) -> DataFrame:
    return files.groupBy("user_id", "file_type").agg(F.count(F.lit(1)).alias("file_count"))


def schema_stats(files: DataFrame) -> DataFrame:
    """Row and column totals from the stored JSON profiles of each user's uploads."""
    prof = F.try_parse_json(F.col("schema"))
    rows = F.try_variant_get(prof, "$.total_rows", "bigint")
    ncols = F.size(F.try_variant_get(prof, "$.column_types", "map<string,variant>"))
    base = files.select(
        "user_id",
        prof.isNotNull().alias("has"),
        F.coalesce(rows, F.lit(0)).alias("rows"),
        F.coalesce(F.when(ncols >= 0, ncols), F.lit(0)).alias("ncols"),
    ).filter("has")
    return base.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("profiled_files"),
        F.sum("rows").cast("bigint").alias("total_rows"),
        (F.sum("rows") / F.count(F.lit(1))).alias("avg_rows"),
        F.coalesce(F.sum("ncols"), F.lit(0)).cast("bigint").alias("total_columns"),
        (F.coalesce(F.sum("ncols"), F.lit(0)) / F.count(F.lit(1))).alias("avg_columns"),
    )


def operation_distribution(logs: DataFrame) -> DataFrame:
    return (
        logs.select("user_id", fold_operation(F.col("operation_type")).alias("operation_type"))
        .groupBy("user_id", "operation_type")
        .agg(F.count(F.lit(1)).alias("operation_count"))
    )


def operation_stats(logs: DataFrame) -> DataFrame:
    t = F.col("processing_time_ms")
    r = F.col("rows_processed")
    tn = F.when(t != 0, t)
    rn = F.when(r != 0, r)
    st = F.col("operation_status")
    stats = logs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_operations"),
        F.count_if(st == "success").alias("successful"),
        F.count_if(st.isin(*FAILED_STATUSES)).alias("failed"),
        (F.count_if(st == "success") * F.lit(100.0) / F.count(F.lit(1))).alias("success_rate_percent"),
        F.avg(tn).alias("avg_time_ms"),
        F.min(tn).alias("min_time_ms"),
        F.max(tn).alias("max_time_ms"),
        F.coalesce(F.sum(rn), F.lit(0)).cast("bigint").alias("total_rows"),
        F.avg(rn).alias("avg_rows"),
        F.max(rn).alias("max_rows"),
    )
    rates = ["total_operations", "successful", "failed", "success_rate_percent", "avg_time_ms", "median_time_ms"]
    others = ["min_time_ms", "max_time_ms", "total_rows", "avg_rows", "max_rows"]
    return with_medians(stats, logs, ["user_id"], {"median_time_ms": tn}).select("user_id", *rates, *others)


def throughput(logs: DataFrame) -> DataFrame:
    ok = F.col("operation_status") == "success"
    t = F.when(ok, F.col("processing_time_ms"))
    secs = F.coalesce(F.sum(t), F.lit(0)) / F.lit(1000.0)
    rows = F.coalesce(F.sum(F.when(ok, F.col("rows_processed"))), F.lit(0)).cast("bigint")
    return logs.groupBy("user_id").agg(
        F.coalesce(F.round(F.avg(F.when(t != 0, t)), 2), F.lit(0.0)).alias("avg_processing_time_ms"),
        rows.alias("total_rows_processed"),
        F.round(secs, 2).alias("total_processing_time_seconds"),
        F.coalesce(F.round(F.try_divide(rows.cast("double"), F.when(secs > 0, secs)), 2), F.lit(0.0)).alias("throughput_rows_per_second"),
    )


def all_users(*tables: DataFrame) -> DataFrame:
    """Distinct user ids over several tables (union then one distinct)."""
    out = None
    for t in tables:
        u = t.select("user_id")
        out = u if out is None else out.unionByName(u)
    return out.filter(F.col("user_id").isNotNull()).distinct()


def recent_performance(logs: DataFrame, users: DataFrame, as_of, days: int = 7) -> DataFrame:
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.expr(f"INTERVAL {int(days)} DAYS")
    win = logs.filter(F.col("created_at").between(start, end) & F.col("processing_time_ms").isNotNull())
    per = win.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_operations"),
        F.round(F.avg("processing_time_ms"), 2).alias("avg_processing_time_ms"),
        F.coalesce(F.sum("rows_processed"), F.lit(0)).cast("bigint").alias("total_rows_processed"),
        F.round(F.count_if(F.col("operation_status") == "success") * F.lit(100.0) / F.count(F.lit(1)), 2).alias("success_rate_percent"),
    )
    return users.join(per, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("total_operations"), F.lit(0)).cast("bigint").alias("total_operations"),
        F.coalesce(F.col("avg_processing_time_ms"), F.lit(0.0)).alias("avg_processing_time_ms"),
        F.coalesce(F.col("total_rows_processed"), F.lit(0)).cast("bigint").alias("total_rows_processed"),
        F.coalesce(F.col("success_rate_percent"), F.lit(100.0)).alias("success_rate_percent"),
    )


def monday_of(ts: Column) -> Column:
    return F.date_trunc("week", ts).cast("date")


def weekly_trends(files: DataFrame, logs: DataFrame) -> DataFrame:
    up = files.groupBy("user_id", monday_of(F.col("created_at")).alias("week")).agg(F.count(F.lit(1)).alias("uploads"))
    ops = logs.groupBy("user_id", monday_of(F.col("created_at")).alias("week")).agg(F.count(F.lit(1)).alias("operations"))
    return up.join(ops, ["user_id", "week"], "full_outer").select(
        "user_id",
        "week",
        F.coalesce(F.col("uploads"), F.lit(0)).cast("bigint").alias("uploads"),
        F.coalesce(F.col("operations"), F.lit(0)).cast("bigint").alias("operations"),
    )


def success_rate_trend(logs: DataFrame) -> DataFrame:
    ok = F.col("operation_status") == "success"
    return logs.groupBy("user_id", F.to_date("created_at").alias("day")).agg(
        F.count_if(ok).alias("successes"),
        F.count(F.lit(1)).alias("total"),
        (F.count_if(ok) * F.lit(100.0) / F.count(F.lit(1))).alias("rate_percent"),
    )


def workflow_gaps(logs: DataFrame, n: int = 10) -> DataFrame:
    """Users whose `n` newest logs include an upload but no normalize."""
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    recent = logs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    op = fold_operation(F.col("operation_type"))
    return (
        recent.groupBy("user_id")
        .agg(F.bool_or(op == "upload").alias("up"), F.bool_or(op == "normalize").alias("norm"))
        .filter(F.col("up") & ~F.col("norm"))
        .select("user_id", F.lit(True).alias("workflow_gap"))
    )


def _file_facts(files: DataFrame) -> DataFrame:
    p, nrm, agg = (is_true(F.col(c)) for c in ("is_processed", "is_normalized", "is_aggregated"))
    return files.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.avg("file_size").alias("mean_size"),
        F.count_if(~p).alias("unprocessed"),
        F.count_if(p & ~nrm).alias("not_normalized"),
        F.count_if(nrm & ~agg).alias("not_aggregated"),
    )


def usage_insights(files: DataFrame, logs: DataFrame, users: DataFrame) -> DataFrame:
    facts = _file_facts(files)
    gaps = workflow_gaps(logs)
    j = users.join(facts, "user_id", "left").join(gaps, "user_id", "left")
    nfiles = F.coalesce(F.col("n_files"), F.lit(0))
    has = nfiles > 0
    none = F.lit(None).cast("double")
    opts = F.array(
        F.when(~has, F.struct(F.lit("onboarding").alias("i"), F.lit("high").alias("p"), none.alias("v"))),
        F.when(has & (F.col("mean_size") > LARGE_FILE_BYTES), F.struct(F.lit("large_files").alias("i"), F.lit("medium").alias("p"), F.round(F.col("mean_size") / F.lit(1048576.0), 1).alias("v"))),
        F.when(has & (F.col("unprocessed") > 0), F.struct(F.lit("unprocessed_files").alias("i"), F.lit("high").alias("p"), F.col("unprocessed").cast("double").alias("v"))),
        F.when(has & is_true(F.col("workflow_gap")), F.struct(F.lit("complete_workflow").alias("i"), F.lit("medium").alias("p"), none.alias("v"))),
    )
    return j.select("user_id", F.explode(F.array_compact(opts)).alias("x")).select(
        "user_id", F.col("x.i").alias("insight"), F.col("x.p").alias("priority"), F.col("x.v").alias("value")
    )


def quality_insights(files: DataFrame) -> DataFrame:
    prof = F.try_parse_json(F.col("schema"))
    issues = F.coalesce(F.try_variant_get(prof, "$.issues", "variant"), F.try_variant_get(prof, "$.data_quality", "variant"))
    nulls = F.try_variant_get(issues, "$.null_columns", "array<variant>")
    dups = F.try_variant_get(issues, "$.duplicate_rows", "double")
    return files.groupBy("user_id").agg(
        F.round(F.avg(mib("file_size")), 2).alias("avg_size_mb"),
        F.count_if(~is_true(F.col("is_processed"))).alias("unprocessed"),
        F.coalesce(F.bool_or(F.size(nulls) > 0), F.lit(False)).alias("has_missing_data"),
        F.coalesce(F.bool_or(dups > 0), F.lit(False)).alias("has_duplicates"),
    )


def recommendations(files: DataFrame, logs: DataFrame, users: DataFrame) -> DataFrame:
    facts = _file_facts(files)
    gaps = workflow_gaps(logs)
    j = users.join(facts, "user_id", "left").join(gaps, "user_id", "left")
    nfiles = F.coalesce(F.col("n_files"), F.lit(0)).cast("bigint")
    none = F.lit(None).cast("bigint")

    def rec(cond, t, p, n):
        return F.when(cond, F.struct(F.lit(t).alias("t"), F.lit(p).alias("p"), n.cast("bigint").alias("n")))

    opts = F.array(
        rec(nfiles < 5, "upload", "medium", nfiles),
        rec(F.coalesce(F.col("unprocessed"), F.lit(0)) > 0, "processing", "high", F.col("unprocessed")),
        rec(F.coalesce(F.col("not_normalized"), F.lit(0)) > 0, "normalization", "medium", F.col("not_normalized")),
        rec(F.coalesce(F.col("not_aggregated"), F.lit(0)) > 0, "aggregation", "low", F.col("not_aggregated")),
        rec(is_true(F.col("workflow_gap")), "workflow", "medium", none),
    )
    return j.select("user_id", F.explode(F.array_compact(opts)).alias("x")).select(
        "user_id", F.col("x.t").alias("type"), F.col("x.p").alias("priority"), F.col("x.n").alias("file_count")
    )


def active_sessions(sessions: DataFrame) -> DataFrame:
    """Active and total sessions per user, plus a grand total with a null user."""
    return sessions.rollup("user_id").agg(
        F.count_if(is_true(F.col("is_active"))).alias("active_sessions"),
        F.count(F.lit(1)).alias("total_sessions"),
        F.grouping("user_id").alias("_g"),
    ).filter(~((F.col("_g") == 0) & F.col("user_id").isNull())).drop("_g")


def datasets_with_recent_ops(files: DataFrame, logs: DataFrame, uploads: int = 10, ops: int = 5) -> DataFrame:
    """Each user's newest uploads, each with its newest logs; uploads without logs stay."""
    wu = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("file_id").desc())
    top = files.select("user_id", "file_id", "original_filename", "created_at").withColumn("upload_rank", F.row_number().over(wu)).filter(
        F.col("upload_rank") <= uploads
    )
    wl = Window.partitionBy("user_id", "file_id").orderBy(F.col("log_created_at").desc(), F.col("log_id").desc())
    lg = (
        logs.select("user_id", "file_id", F.col("id").alias("log_id"), "operation_type", "operation_status", F.col("created_at").alias("log_created_at"))
        .join(top.select("user_id", "file_id"), ["user_id", "file_id"], "left_semi")
        .withColumn("log_rank", F.row_number().over(wl))
        .filter(F.col("log_rank") <= ops)
    )
    return top.join(lg, ["user_id", "file_id"], "left").select(
        "user_id",
        F.col("upload_rank").cast("int"),
        "file_id",
        "original_filename",
        F.col("log_rank").cast("int"),
        "log_id",
        "operation_type",
        "operation_status",
        "log_created_at",
    )


def dataset_operations(files: DataFrame, logs: DataFrame) -> DataFrame:
    """Logs whose (file_id, user_id) matches an upload and its owner."""
    return logs.join(files.select("file_id", "user_id"), ["file_id", "user_id"], "left_semi").select(
        "id", "file_id", "user_id", "operation_type", "operation_status", "created_at"
    )


def daily_activity(files: DataFrame, logs: DataFrame, start: str, end: str) -> DataFrame:
    """Uploads and operations per day in [start, end], with empty days as zero."""
    spark = files.sparkSession
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    spine = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    up = files.select(F.to_date("created_at").alias("day")).filter(F.col("day").between(lo, hi)).groupBy("day").agg(F.count(F.lit(1)).alias("uploads"))
    op = logs.select(F.to_date("created_at").alias("day")).filter(F.col("day").between(lo, hi)).groupBy("day").agg(F.count(F.lit(1)).alias("operations"))
    return spine.join(up, "day", "left").join(op, "day", "left").select(
        "day",
        F.coalesce(F.col("uploads"), F.lit(0)).cast("bigint").alias("uploads"),
        F.coalesce(F.col("operations"), F.lit(0)).cast("bigint").alias("operations"),
    )


def page_per_user(files: DataFrame, limit: int = 50, offset: int = 0) -> DataFrame:
    """Positions offset+1 .. offset+limit of each user's uploads, newest first."""
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("file_id").desc())
    totals = files.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_count"))
    ranked = files.select("user_id", "file_id", "original_filename", "created_at").withColumn("position", F.row_number().over(w))
    page = ranked.filter((F.col("position") > offset) & (F.col("position") <= offset + limit))
    return page.join(totals, "user_id").select(
        "user_id", F.col("position").cast("int"), "file_id", "original_filename", "created_at", "total_count"
    )


def recent_activity(logs: DataFrame, n: int = 10) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    return (
        logs.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("user_id", F.col("rank").cast("int"), "id", "file_id", "operation_type", "operation_status", "created_at")
    )
