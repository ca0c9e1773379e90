"""Loading raw tables: typed read, quarantine of rows that break column rules, typed write."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from joinery import schema
from joinery.functions.frames import conform
from joinery.sources.sinks import write_table
from joinery.sources.tables import read_table

INGEST_COLUMNS = "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint"


def failed_checks(table: str):
    """An array of (column_name, check) structs for the rules a row breaks (empty if none)."""
    checks = []
    if table == "requests":
        for c in ("request_id", "kind", "issued_at"):
            checks.append(F.when(F.col(c).isNull(), F.struct(
                F.lit(c).alias("column_name"), F.lit("not_null").alias("check"))))
        checks.append(F.when(~F.col("kind").isin(*schema.REQUEST_KINDS), F.struct(
            F.lit("kind").alias("column_name"), F.lit("unknown_kind").alias("check"))))
    else:
        required = set(schema.required_columns(table))
        for field in schema.struct(table).fields:
            if field.name in required:
                checks.append(F.when(F.col(field.name).isNull(), F.struct(
                    F.lit(field.name).alias("column_name"), F.lit("not_null").alias("check"))))
            if isinstance(field.dataType, StringType):
                limit = (schema.STATUS_MAX_LENGTH if field.name == "status"
                         else schema.TEXT_MAX_LENGTH)
                checks.append(F.when(F.char_length(F.col(field.name)) > limit, F.struct(
                    F.lit(field.name).alias("column_name"), F.lit("too_long").alias("check"))))
    return F.array_compact(F.array(*checks))


def split_table(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(loaded rows unchanged, quarantined rows with their failed checks)."""
    tagged = df.withColumn("_failed", failed_checks(table))
    loaded = tagged.filter(F.size("_failed") == 0).drop("_failed")
    quarantined = tagged.filter(F.size("_failed") > 0).withColumnRenamed("_failed", "failed_checks")
    return loaded, quarantined


def ingest_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read every table from ``source`` with its declared schema, write loaded rows to
    ``target/tables/<name>`` and quarantined rows to ``target/quarantine/<name>``.

    Counts come from the written files (Parquet footers), so the source is read once.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("target must differ from the folder being read")
    for table in schema.TABLES:
        loaded, quarantined = split_table(read_table(spark, source, table), table)
        write_table(loaded, f"{target}/tables/{table}")
        write_table(quarantined, f"{target}/quarantine/{table}")
    counts = []
    for table in schema.TABLES:
        flags = (spark.read.parquet(f"{target}/tables/{table}").select(F.lit(0).alias("_bad"))
                 .unionByName(spark.read.parquet(f"{target}/quarantine/{table}")
                              .select(F.lit(1).alias("_bad"))))
        counts.append(flags.agg(F.count(F.lit(1)).alias("rows_read"),
                                F.sum("_bad").alias("rows_quarantined"))
                      .withColumn("table_name", F.lit(table)))
    out = reduce(DataFrame.unionByName, counts).fillna(0, subset=["rows_quarantined"])
    out = out.withColumn("rows_loaded", F.col("rows_read") - F.col("rows_quarantined"))
    return conform(out, INGEST_COLUMNS)
