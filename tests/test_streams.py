"""Streams equal their batch twins over several micro-batches, late rows and a restart.

The test cuts each streamed table into files whose rows are spread over the whole key range (so
many calls arrive after calls with higher ids), repeats some rows in a later file, delivers the
files in two steps and restarts the stream from its checkpoint in between.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from joinery.operators import periods, procedures, triggers
from joinery.schema import REQUEST_KINDS
from joinery.streaming import ledgers, streams
from joinery.streaming.runner import StreamFolders
from tests.conftest import assert_same_rows, data_dir, rows_of


def _split(table: str, key: str, change=None, parts: int = 3) -> list[pa.Table]:
    data = pq.read_table(os.path.join(data_dir(), f"{table}.parquet"))
    if change:
        data = change(data)
    keys = data.column(key).to_pylist()
    chunks = []
    for p in range(parts):
        mask = pa.array([(k * 7919) % parts == p for k in keys])
        chunks.append(data.filter(mask))
    # Redeliver a slice of the first file inside the last one.
    chunks[-1] = pa.concat_tables([chunks[-1], chunks[0].slice(0, 50)])
    return chunks


def _run_in_two_steps(spark, tables, table, key, run, change=None):
    source = tempfile.mkdtemp(prefix="stream-src-")
    state = StreamFolders(tempfile.mkdtemp(prefix="stream-state-"))
    chunks = _split(table, key, change)
    for i, chunk in enumerate(chunks[:2]):
        pq.write_table(chunk, os.path.join(source, f"{table}_{i:02d}.parquet"))
    run(tables, source, state, 1)
    pq.write_table(chunks[2], os.path.join(source, f"{table}_02.parquet"))
    result = rows_of(run(tables, source, state, 1))
    shutil.rmtree(source)
    return result


@pytest.mark.parametrize("name", ["paid", "allocation", "status", "ingest"])
def test_request_streams_equal_batch(name, spark, tables):
    run, batch = {
        "paid": (streams.stream_paid_orders,
                 lambda t: triggers.mark_paid_orders(t).report.selectExpr(
                     "order_id", "settled_total", "status_after = 'Opłacone' AS paid")),
        "allocation": (ledgers.stream_stock_allocation,
                       lambda t: procedures.add_order_lines(t).report),
        "status": (ledgers.stream_status_changes, triggers.order_status_changes),
        "ingest": (streams.stream_ingest_requests,
                   lambda t: t.requests_once().filter(F.col("kind").isin(*REQUEST_KINDS))),
    }[name]
    got = _run_in_two_steps(spark, tables, "requests", "request_id", run)
    if name == "paid":
        # A paid flag computed from the settled total and the stored price.
        expected = rows_of(triggers.mark_paid_orders(tables).report.join(
            tables.orders_once().select("order_id", "price"), "order_id").selectExpr(
            "order_id", "settled_total", "settled_total >= price AS paid"))
    else:
        expected = rows_of(batch(tables))
    assert_same_rows(got, expected)


def test_allocation_when_products_compete_for_line_ids(spark, tables):
    """Line ids are made to repeat, so calls for different products ask for one id in different batches."""
    few = 3000

    def share_ids(data: pa.Table) -> pa.Table:
        ids = pa.array([None if n is None else -(n % few) for n in data.column("order_detail_id").to_pylist()],
                       pa.int64())
        return data.set_column(data.column_names.index("order_detail_id"), "order_detail_id", ids)

    shared = tables["requests"].withColumn("order_detail_id", -(F.col("order_detail_id") % few))
    batch = procedures.add_order_lines(tables.replace(requests=shared))
    folders = []

    def run(t, source, state, files):
        folders.append(state)
        return ledgers.stream_stock_allocation(t, source, state, files)

    got = _run_in_two_steps(spark, tables, "requests", "request_id", run, share_ids)
    expected = rows_of(batch.report)
    assert_same_rows(got, expected)
    assert "duplicate_key" in {r[2] for r in expected}
    made = spark.read.parquet(folders[0].output("production_orders"))
    newest = made.agg(F.max("batch")).first()[0]
    assert_same_rows(
        rows_of(made.where(F.col("batch") == newest).select("order_detail_id", "quantity")),
        rows_of(batch.tables["production_orders"].join(tables["production_orders"], "production_order_id",
                                                       "left_anti").select("order_detail_id", "quantity")))


def test_production_receipts_equal_batch(spark, tables):
    got = _run_in_two_steps(spark, tables, "production_details", "production_order_id",
                            streams.stream_production_receipts)
    expected = rows_of(triggers.receive_production(tables).report.drop("status_after"))
    assert_same_rows(got, expected)


def test_order_balances_equal_batch(spark, tables):
    got = _run_in_two_steps(spark, tables, "payments", "payment_id",
                            streams.stream_order_balances)
    from joinery.operators.orders import order_balance_rows
    paid_orders = tables.payments_once().select("order_id").distinct()
    expected = rows_of(order_balance_rows(tables).join(paid_orders, "order_id", "left_semi")
                       .select("order_id", "order_total", "paid_amount", "outstanding_amount"))
    assert_same_rows(got, expected)


def test_sales_stream_equals_batch(spark, tables):
    got = _run_in_two_steps(spark, tables, "order_details", "order_id",
                            streams.stream_sales_by_period)
    assert_same_rows(got, rows_of(periods.sales_by_period(tables)))


def test_paid_orders_with_watermark_equal_batch(spark, tables):
    """With a watermark wider than the log's span, bounded state gives the same result."""
    got = _run_in_two_steps(
        spark, tables, "requests", "request_id",
        lambda t, src, st_, n: streams.stream_paid_orders(t, src, st_, n, watermark="60 days"))
    expected = rows_of(triggers.mark_paid_orders(tables).report.join(
        tables.orders_once().select("order_id", "price"), "order_id").selectExpr(
        "order_id", "settled_total", "settled_total >= price AS paid"))
    assert_same_rows(got, expected)
