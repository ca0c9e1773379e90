"""Large stores are worked through in more tasks, not in larger ones; all rows are built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from joinery import schema
from joinery.operators import orders, procedures
from joinery.plans import alternate
from joinery.sources import tables
from tests.builders import build_tables


def test_tasks_stay_small_as_order_lines_grow(spark, tmp_path, monkeypatch):
    lines = [(i, i // 3, i % 5, 1, None, "x") for i in range(3000)] * 2
    rows = {"order_details": lines, "customer_orders": [(i, 1, None, None, None, None, None, "y") for i in range(1000)],
            "products": [(i, "table", None, None, None, None) for i in range(5)]}
    for name, data in rows.items():
        spark.createDataFrame(data, schema.struct(name)).write.parquet(str(tmp_path / f"{name}.parquet"))
    usual = orders.order_lines(tables.Tables.load(spark, str(tmp_path)))
    monkeypatch.setattr(tables, "TASK_LINES", 50)
    spread = orders.order_lines(tables.Tables.load(spark, str(tmp_path)))
    assert spread.rdd.getNumPartitions() == 6000 // 50
    assert sorted(spread.collect(), key=str) == sorted(usual.collect(), key=str)
    assert spread.count() == 3000


def test_deleting_orders_searches_what_holds_them_once(spark, tmp_path):
    orders = [(i, 1, None, None, None, None, None, "y") for i in range(4)]
    lines = [(i, i // 2, 1, 1, None, "x") for i in range(8)]
    rows = {"customer_orders": orders, "order_details": lines, "payments": [(1, 2, None, None, "z")],
            "production_orders": [(1, 7, None, 1, 1, "v")]}
    for name in schema.TABLES:
        spark.createDataFrame(rows.get(name, []), schema.struct(name)).write.parquet(str(tmp_path / f"{name}.parquet"))
    t = tables.Tables.load(spark, str(tmp_path))
    outcome = procedures.cascade_delete(t, spark.range(4).withColumnRenamed("id", "order_id"))
    assert sorted(tuple(r) for r in outcome.report.collect()) == [
        (0, True, None, 2), (1, True, None, 2), (2, False, "held_by_payment", 0), (3, False, "held_by_production_order", 0)]
    assert sorted(r.order_id for r in outcome.tables["customer_orders"].collect()) == [2, 3]
    for frame in (outcome.report, outcome.rejected, *outcome.tables.values()):
        assert not any("payments" in file for file in frame.inputFiles())


def test_orders_report_removes_copies_of_orders_once(spark, tmp_path):
    placed = dt.datetime(2024, 2, 1)
    rows = {"customer_orders": [(i, 1, placed, None, None, None, None, "y") for i in range(4)] * 2,
            "order_details": [(i, i // 2, 1, 1, None, "x") for i in range(6)] * 2}
    for name, data in rows.items():
        spark.createDataFrame(data, schema.struct(name)).write.parquet(str(tmp_path / f"{name}.parquet"))
    report = orders.orders_report(tables.Tables.load(spark, str(tmp_path)))
    assert [(r.order_id, r.total_items) for r in report.collect()] == [(0, 2), (1, 2), (2, 2), (3, 0)]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    by_order = [line for line in plan.splitlines() if "Aggregate [order_id#" in line and "count(" not in line]
    assert len([line for line in by_order if "order_detail_id" not in line]) == 1


def test_repricing_matches_new_lines_with_stored_ones_only(spark):
    order = {"customer_id": 1, "discount": Decimal("0.00"), "price": Decimal("5.00"), "status": "y"}
    line = {"product_id": 1, "quantity": 2, "unit_price": Decimal("1.50"), "status": "x"}
    t = build_tables(spark, customer_orders=[order | {"order_id": i} for i in range(3)] * 2,
                     order_details=[line | {"order_detail_id": i, "order_id": i} for i in range(2)] * 2)
    new = t["order_details"].limit(0).unionByName(spark.createDataFrame(
        [(7, 1, 1, 1, Decimal("4.00"), "x"), (8, 2, 1, 1, Decimal("9.00"), "x")], schema.struct("order_details")))
    prices = procedures.repriced_orders(t, new)
    assert sorted(tuple(r) for r in prices.collect()) == [
        (1, Decimal("5.00"), Decimal("7.00")), (2, Decimal("5.00"), Decimal("9.00"))]
    assert prices._jdf.queryExecution().optimizedPlan().toString().count("Join LeftSemi") == 1


def test_alternate_schema_deals_rows_out_before_it_compares_them(spark, tmp_path, monkeypatch):
    rows = {"customers": [(i, 1, "street", "town", "00-000") for i in range(300)] * 2,
            "order_details": [(i, i // 3, i % 5, 1, None, "x") for i in range(3000)]}
    for name in schema.TABLES:
        spark.createDataFrame(rows.get(name, []), schema.struct(name)).write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(tables, "TASK_LINES", 50)
    targets = alternate.target_rows(tables.Tables.load(spark, str(tmp_path)))
    assert targets["customers"].rdd.getNumPartitions() == 3000 // 50
    assert targets["customers"].count() == 300
    assert targets["order_details"].count() == 3000
