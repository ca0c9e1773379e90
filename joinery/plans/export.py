"""Nightly export of the period reports, partitioned by year and published atomically."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.functions.frames import conform
from joinery.operators.periods import REPORTS
from joinery.sources.sinks import publish
from joinery.sources.tables import Tables

EXPORT_COLUMNS = "report string, year int, rows_written bigint"


def export_period_reports(t: Tables, root: str) -> DataFrame:
    """Publish each period report under ``root/<report>``, partitioned by year.

    Returns rows written per report and year, counted from what was written.
    """
    spark = t.spark
    summaries = []
    for name, report in REPORTS.items():
        path = publish(report(t), root, name, partition_by=["year"])
        summaries.append(spark.read.parquet(path).groupBy("year")
                         .agg(F.count(F.lit(1)).alias("rows_written"))
                         .withColumn("report", F.lit(name)))
    return conform(reduce(DataFrame.unionByName, summaries), EXPORT_COLUMNS)
