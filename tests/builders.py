"""Small hand-built tables for tests: every table exists, empty unless rows are given."""

from __future__ import annotations

from pyspark.sql import SparkSession

from joinery import schema
from joinery.sources.tables import Tables


def build_tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    frames = {}
    for name in (*schema.TABLES, "output_records"):
        struct = schema.struct(name)
        data = [tuple(r.get(f.name) for f in struct.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, struct)
    return Tables(spark, frames)


def request(request_id: int, kind: str, issued_at, **params) -> dict:
    return {"request_id": request_id, "kind": kind, "issued_at": issued_at, **params}
