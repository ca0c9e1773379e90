"""Writing results.

Jobs never write into the folder they read.  Each run writes under a fresh folder, so a
retried or repeated run cannot mix with an earlier one.  Reports that readers poll are
*published*: every run writes a new version folder and, only after that write has committed,
appends one row to the report's manifest table.  Readers take the newest version listed in the
manifest, so they never see a half-written report, and a rerun replaces what they see rather than
appending to it.  Older versions stay on disk until an operator removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_tables(frames: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each frame as ``folder/<name>``; returns the paths."""
    return {name: write_table(df, f"{folder}/{name}") for name, df in frames.items()}


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write a new version of report ``name`` under ``root`` and list it in the manifest."""
    spark = df.sparkSession
    stamp = dt.datetime.now(dt.timezone.utc)
    version = f"{stamp.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/{name}/version={version}"
    write_table(df, path, partition_by)
    entry = spark.createDataFrame(
        [(name, version, path, stamp.replace(tzinfo=None))],
        "report string, version string, path string, published_at timestamp_ntz")
    entry.write.mode("append").parquet(f"{root}/{MANIFEST}")
    return path


def published_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest published version of ``name``, or None."""
    latest = (spark.read.parquet(f"{root}/{MANIFEST}").filter(F.col("report") == name)
              .orderBy(F.col("version").desc()).select("path").first())
    return latest["path"] if latest else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = published_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return spark.read.parquet(path)
