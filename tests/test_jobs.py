"""Loading, catalog, log de-duplication and publishing, checked by round trips and brute force."""

from __future__ import annotations

import tempfile

import duckdb

from joinery import schema
from joinery.plans import catalog, ingest, jobs
from joinery.plans.export import export_period_reports
from joinery.operators import periods
from joinery.sources.sinks import read_published
from tests.conftest import assert_same_rows, data_dir, duck_rows, rows_of


def test_ingest_splits_every_row_once(spark, duck):
    target = tempfile.mkdtemp(prefix="ingest-") + "/out"
    counts = {r.table_name: r for r in ingest.ingest_tables(spark, data_dir(), target).collect()}
    assert set(counts) == set(schema.TABLES)
    for table in schema.TABLES:
        stored = duck.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        loaded = spark.read.parquet(f"{target}/tables/{table}")
        row = counts[table]
        assert row.rows_read == stored == row.rows_loaded + row.rows_quarantined
        assert loaded.count() == row.rows_loaded
    # Quarantined domain rows are exactly the rows with a column violation.
    bad_keys = {r.row_key for r in spark.read.parquet(f"{target}/quarantine/customers")
                .selectExpr("CAST(customer_id AS STRING) AS row_key").collect()}
    flagged = {k for (k,) in duck_rows(duck, "SELECT DISTINCT CAST(customer_id AS VARCHAR) FROM customers "
                                               "WHERE city IS NULL OR address IS NULL OR postal_code IS NULL "
                                               "OR type IS NULL OR length(address) > 255 "
                                               "OR length(city) > 255 OR length(postal_code) > 255")}
    assert bad_keys == flagged


def test_catalog_counts_every_name(tables, duck):
    counts = {r.name: (r.kind, r.row_count) for r in catalog.catalog_counts(tables).collect()}
    assert len(counts) == 32
    for table in schema.TABLES:
        assert counts[table] == ("table", duck.execute(f"SELECT count(*) FROM {table}").fetchone()[0])
    for view, fn in catalog.VIEWS.items():
        assert counts[view] == ("view", fn(tables).count())


def test_dedupe_keeps_first_stored_position(spark):
    con = duckdb.connect()
    expected = duck_rows(con, f"""
        SELECT * EXCLUDE (file_row_number, k),
               file_row_number + 1 AS arrival_rank
        FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY file_row_number) AS k
              FROM read_parquet('{data_dir()}/requests.parquet', file_row_number = true))
        WHERE k = 1 ORDER BY request_id""")
    got = rows_of(jobs.dedupe_requests(spark, data_dir()))
    assert_same_rows(got, expected, ordered=True)


def test_export_publishes_and_replaces(spark, tables):
    root = tempfile.mkdtemp(prefix="reports-")
    first = {(r.report, r.year): r.rows_written for r in export_period_reports(tables, root).collect()}
    second = {(r.report, r.year): r.rows_written for r in export_period_reports(tables, root).collect()}
    assert first == second
    for name, report in periods.REPORTS.items():
        published = read_published(spark, root, name)
        assert_same_rows(rows_of(published.select(*report(tables).columns)), rows_of(report(tables)))
