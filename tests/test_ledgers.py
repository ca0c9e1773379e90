"""Streams over small logs made up for the test, delivered file by file."""

import datetime as dt
import time
from decimal import Decimal

import pytest

from joinery.streaming import ledgers, streams
from joinery.streaming.runner import StreamFolders
from tests.builders import build_tables, request

NOW = dt.datetime(2024, 12, 1)


@pytest.fixture(scope="module")
def shop(spark):
    return build_tables(
        spark, customers=[{"customer_id": 1, "type": 0, "address": "a", "city": "b", "postal_code": "c"}],
        products=[{"product_id": 1, "name": "Fotel", "production_cost": Decimal(1), "units_per_day": 1, "unit_price": Decimal(3),
                   "units_in_stock": 10}],
        customer_orders=[{"order_id": 1, "customer_id": 1, "order_date": NOW, "planed_ready_date": NOW, "discount": Decimal(0),
                          "price": Decimal(9), "status": "Nowe"}])


def deliver(spark, folder, n, table, rows):
    build_tables(spark, **{table: rows})[table].coalesce(1).write.parquet(f"{folder}/part{n}")
    import glob
    import os
    (file,) = glob.glob(f"{folder}/part{n}/*.parquet")
    os.rename(file, f"{folder}/{table}_{n}.parquet")


def call(i, status, order_id=1):
    return request(i, "update_order_status", NOW, order_id=order_id, status=status)


def test_late_calls_take_back_a_transition(spark, tmp_path, shop):
    source, state = tmp_path / "log", StreamFolders(str(tmp_path / "state"))
    source.mkdir()
    run = lambda: [tuple(r)[:4] for r in ledgers.stream_status_changes(shop, str(source), state).orderBy("request_id").collect()]
    assert run() == []
    deliver(spark, source, 0, "requests", [call(10, "Realizowane"), call(20, "Nowe"), call(5, "Nowe", 2)])
    assert run() == [(10, 1, "Nowe", "Realizowane"), (20, 1, "Realizowane", "Nowe")]
    deliver(spark, source, 1, "requests", [call(5, "Realizowane"), call(10, "Realizowane"), request(
        3, "create_order", NOW, order_id=2, customer_id=1, event_date=NOW, ready_date=NOW, status="Zakończone")])
    assert run() == [(5, 1, "Nowe", "Realizowane"), (5, 2, "Zakończone", "Nowe"), (20, 1, "Realizowane", "Nowe")]


def test_quiet_orders_keep_their_last_status_alone(spark, tmp_path, shop):
    source, state = tmp_path / "log", StreamFolders(str(tmp_path / "state"))
    source.mkdir()
    run = lambda: [tuple(r)[:4] for r in ledgers.stream_status_changes(
        shop, str(source), state, quiet_ms=1).orderBy("request_id").collect()]
    deliver(spark, source, 0, "requests", [call(10, "Realizowane"), call(20, "Opłacone")])
    first = run()
    time.sleep(0.1)
    deliver(spark, source, 1, "requests", [call(99, "Nowe", 7)])  # another order: the timer of the first one goes off
    assert run() == first
    deliver(spark, source, 2, "requests", [call(15, "Nowe"), call(30, "Zakończone")])
    assert run() == [*first, (30, 1, "Opłacone", "Zakończone")]


def test_late_line_takes_stock_back(spark, tmp_path, shop):
    source, state = tmp_path / "log", StreamFolders(str(tmp_path / "state"))
    source.mkdir()
    line = lambda i, units, order_id=1, key=None: request(
        i, "add_order_line", NOW, order_id=order_id, order_detail_id=key or i, product_id=1, quantity=units)
    run = lambda: {r.request_id: (r.accepted, r.stock_before, r.allocated, r.shortfall)
                   for r in ledgers.stream_stock_allocation(shop, str(source), state).collect()}
    deliver(spark, source, 0, "requests", [line(20_000, 6), line(40_000, 6), line(60_000, 6), line(7, 1, 2)])
    assert run() == {7: (False, None, None, None), 20_000: (True, 10, 6, 0), 40_000: (True, 4, 4, 2), 60_000: (True, 0, 0, 6)}
    deliver(spark, source, 1, "requests", [line(10, 5, key=40_000), line(20_000, 6)])  # takes the second line's id
    assert run() == {7: (False, None, None, None), 10: (True, 10, 5, 0), 20_000: (True, 5, 5, 1), 40_000: (False, None, None, None),
                     60_000: (True, 0, 0, 6)}


def test_sales_survive_a_first_batch_without_known_orders(spark, tmp_path, shop):
    source, state = tmp_path / "lines", StreamFolders(str(tmp_path / "state"))
    source.mkdir()
    line = lambda key, order_id: {"order_detail_id": key, "order_id": order_id, "product_id": 1, "quantity": 2,
                                  "unit_price": Decimal(3), "status": "Gotowe"}
    run = lambda: [r.total_quantity for r in streams.stream_sales_by_period(shop, str(source), state, 1).collect()]
    deliver(spark, source, 0, "order_details", [line(1, 77)])
    assert run() == []
    deliver(spark, source, 1, "order_details", [line(2, 1)])
    assert run() == [2]
