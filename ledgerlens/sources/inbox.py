"""Admission of files waiting in the landing area.

Works on a listing table (path, length), such as the one Spark's
`binaryFile` source gives without reading file contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Extensions accepted for ingestion.
ALLOWED_EXTENSIONS = [".csv", ".xlsx", ".xls", ".json"]

# Largest accepted file: 100 MiB.
MAX_FILE_BYTES = 104857600


def extension(path_col: F.Column) -> F.Column:
    """Lower-cased text from the last dot of the final path segment, dot included.

    Empty when the segment has no dot other than a leading one.
    """
    segment = F.regexp_extract(path_col, r"[^/]*$", 0)
    return F.lower(F.regexp_extract(segment, r"^.+(\.[^.]*)$", 1))


def admit_files(listing: DataFrame, path: str = "path", length: str = "length") -> DataFrame:
    """Per file: extension, admitted flag and reject reason (type test first)."""
    ext = extension(F.col(path))
    reason = F.when(~ext.isin(*ALLOWED_EXTENSIONS), F.lit("unsupported_type")).when(
        F.col(length) > MAX_FILE_BYTES, F.lit("too_large")
    )
    return listing.select(path, ext.alias("extension"), reason.isNull().alias("admitted"), reason.alias("reject_reason"))


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """A listing (path, length, modified_at) of a folder, without reading contents."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(folder)
    return df.select("path", "length", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))
