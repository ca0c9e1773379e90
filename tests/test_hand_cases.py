"""Hand-worked cases on tiny tables built here, including odd rows (NULLs, copies, negatives)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from joinery.operators import (customers, inventory, orders, periods, procedures, production,
                               triggers)
from tests.builders import build_tables, request

T0 = dt.datetime(2024, 12, 1, 8, 0, 0)


def _product(pid, name="Krzesło A", stock=10, rate=5, price="100.00", cost="50.00"):
    return {"product_id": pid, "name": name, "production_cost": D(cost), "units_per_day": rate,
            "unit_price": D(price), "units_in_stock": stock}


def _order(oid, cid=1, price="100.00", discount="0.00", status="Nowe", when=T0):
    return {"order_id": oid, "customer_id": cid, "order_date": when,
            "planed_ready_date": when + dt.timedelta(days=7), "collect_date": None,
            "discount": D(discount), "price": D(price), "status": status}


def _line(lid, oid, pid, qty, price="10.00", status="Oczekuje"):
    return {"order_detail_id": lid, "order_id": oid, "product_id": pid, "quantity": qty,
            "unit_price": D(price), "status": status}


def test_customer_in_both_and_neither(spark):
    t = build_tables(
        spark,
        customers=[{"customer_id": 1, "type": 0, "address": "a", "city": None, "postal_code": "1"},
                   {"customer_id": 2, "type": 1, "address": "b", "city": "X", "postal_code": "2"}],
        individual_customers=[{"customer_id": 1, "firstname": "Ala", "lastname": "Nowak",
                               "email": None}],
        company_customers=[{"customer_id": 1, "name": "Firma", "nip": 1234567890,
                            "email": "f@x.example"}])
    directory = {r.customer_id: r for r in customers.customer_directory(t).collect()}
    listing = {r.customer_id: r for r in customers.customers_all(t).collect()}
    assert (directory[1].customer_type, directory[1].name_or_company, directory[1].email) == (
        "Indywidualny", "Ala Nowak", None)
    assert (listing[1].customer_type, listing[1].customer_name, listing[1].email) == (
        "company", "Ala Nowak", "f@x.example")
    assert (directory[2].customer_type, directory[2].name_or_company) == ("Nieznany", None)
    assert (listing[2].customer_type, listing[2].customer_name) == ("individual", None)


def test_net_shares_round_each_line(spark):
    t = build_tables(spark, products=[_product(1)],
                     customer_orders=[_order(1, price="100.00"), _order(2, price="50.00")],
                     order_details=[_line(1, 1, 1, 1), _line(2, 1, 1, 1), _line(3, 1, 1, 1),
                                    _line(3, 1, 1, 1),  # exact copy counts once
                                    _line(4, 2, 1, 0)])
    net = {r.order_detail_id: r.net_line_total for r in orders.order_line_revenue(t).collect()}
    assert net == {1: D("33.33"), 2: D("33.33"), 3: D("33.33"), 4: D("0.00")}


def test_percent_discount_rounds_before_subtracting(spark):
    t = build_tables(spark, customer_orders=[_order(1, discount="0.15"), _order(2, discount="0.50")],
                     order_details=[_line(1, 1, 1, 100, "10.00"), _line(2, 2, 1, 1, "1.00")])
    totals = {r.order_id: r.order_total for r in orders.order_totals(t).collect()}
    assert totals == {1: D("998.50"), 2: D("0.99")}


def test_iso_week_and_calendar_year(spark):
    t = build_tables(spark, products=[_product(1)],
                     customer_orders=[_order(1, when=dt.datetime(2020, 12, 31, 12)),
                                      _order(2, when=dt.datetime(2021, 1, 1, 12))],
                     order_details=[_line(1, 1, 1, 1), _line(2, 2, 1, 1)])
    keys = sorted((r.year, r.iso_week, r.quarter, r.month)
                  for r in periods.sales_by_period(t).collect())
    assert keys == [(2020, 53, 4, 12), (2021, 53, 1, 1)]


def test_stock_labels_and_plan(spark):
    t = build_tables(spark,
                     products=[_product(1, stock=0), _product(2, stock=4), _product(3, stock=5),
                               _product(4, stock=-1), _product(5, stock=10)],
                     order_details=[_line(1, 1, 5, 4), _line(2, 1, 5, 9),
                                    _line(3, 1, 5, 3, status="Gotowe")],
                     production_orders=[
                         {"production_order_id": 1, "order_detail_id": None, "order_date": T0,
                          "product_id": 5, "quantity": 5, "status": "Planowane"},
                         {"production_order_id": 2, "order_detail_id": None, "order_date": T0,
                          "product_id": 5, "quantity": 2, "status": "Zakończone"}])
    labels = {r.product_id: r.stock_status for r in inventory.inventory_status(t).collect()}
    assert labels == {1: "Brak w magazynie", 2: "Niski stan", 3: "Dostępny", 4: "Niski stan",
                      5: "Dostępny"}
    plan = {r.product_id: r for r in inventory.stock_after_plan(t).collect()}[5]
    assert (plan.open_quantity, plan.planned_quantity, plan.stock_balance,
            plan.balance_after_plan) == (13, 7, -3, 4)


def test_days_at_rate(spark):
    t = build_tables(spark, products=[_product(1, rate=5), _product(2, rate=0)],
                     production_orders=[
                         {"production_order_id": i, "order_detail_id": None, "order_date": T0,
                          "product_id": p, "quantity": 11, "status": "Planowane"}
                         for i, p in ((1, 1), (2, 2), (3, 99))])
    est = {r.production_order_id: r.estimated_days
           for r in production.production_estimates(t).collect()}
    days = {r.production_order_id: r.production_days
            for r in production.production_days(t).collect()}
    assert est == {1: 3, 2: None}
    assert days == {1: 3, 2: 0, 3: None}


def test_allocation_in_call_order_with_late_rows(spark):
    t = build_tables(
        spark, products=[_product(1, stock=10), _product(2, stock=-2)],
        customer_orders=[_order(1)],
        requests=[request(3, "add_order_line", T0, order_id=1, order_detail_id=13, product_id=1,
                          quantity=3),
                  request(1, "add_order_line", T0, order_id=1, order_detail_id=11, product_id=1,
                          quantity=7),
                  request(2, "add_order_line", T0, order_id=1, order_detail_id=12, product_id=1,
                          quantity=5),
                  request(2, "add_order_line", T0, order_id=1, order_detail_id=12, product_id=1,
                          quantity=5),  # redelivered copy
                  request(4, "add_order_line", T0, order_id=1, order_detail_id=14, product_id=2,
                          quantity=1),
                  request(5, "add_order_line", T0, order_id=1, order_detail_id=15, product_id=-1,
                          quantity=1),
                  request(6, "add_order_line", T0, order_id=9, order_detail_id=16, product_id=1,
                          quantity=None)])
    out = procedures.add_order_lines(t)
    rows = {r.request_id: r for r in out.report.collect()}
    assert [(rows[i].stock_before, rows[i].allocated, rows[i].shortfall) for i in (1, 2, 3)] == [
        (10, 7, 0), (3, 3, 2), (0, 0, 3)]
    assert (rows[4].stock_before, rows[4].allocated, rows[4].shortfall) == (-2, 0, 3)
    assert (rows[5].reason, rows[5].error_code) == ("unknown_product", 50001)
    assert rows[6].reason == "unknown_order"
    stock = {r.product_id: r.units_in_stock for r in out.tables["products"].collect()}
    assert stock == {1: 0, 2: -2}
    assert out.tables["production_orders"].count() == 3


def test_withdrawals_are_all_or_nothing(spark):
    t = build_tables(spark, products=[_product(1, stock=10), _product(2, stock=-1)],
                     requests=[request(i, "decrease_stock", T0, product_id=p, quantity=q)
                               for i, p, q in ((1, 1, 7), (2, 1, 5), (3, 1, 3), (4, 2, 0),
                                               (5, 1, -1), (6, 3, 1))])
    rows = {r.request_id: (r.accepted, r.error_code, r.stock_before, r.stock_after)
            for r in procedures.decrease_stock(t).report.collect()}
    assert rows == {1: (True, None, 10, 3), 2: (False, 50004, 3, 3), 3: (True, None, 3, 0),
                    4: (False, 50004, -1, -1), 5: (False, None, None, None),
                    6: (False, 50003, None, None)}


def test_strict_payment_marks_paid_only_when_settled(spark):
    t = build_tables(spark, customers=[{"customer_id": 1, "type": 0, "address": "a",
                                        "city": "c", "postal_code": "p"}],
                     customer_orders=[_order(1, price="100.00", status="Realizowane")],
                     requests=[request(1, "register_payment", T0, order_id=1, payment_id=1,
                                       amount=D("1.00"), event_date=T0),
                               request(2, "register_payment", T0, order_id=1, payment_id=2,
                                       amount=D("99.00"), event_date=T0)])
    strict = {r.request_id: r.order_status_after
              for r in procedures.register_payments_strict(t).report.collect()}
    loose = {r.request_id: r.order_status_after
             for r in procedures.register_payments(t).report.collect()}
    assert strict == {1: "Realizowane", 2: "Opłacone"}
    assert loose == {1: "Opłacone", 2: "Opłacone"}


def test_completion_deducts_every_time(spark):
    t = build_tables(spark, products=[_product(1, stock=10)],
                     customers=[{"customer_id": 1, "type": 0, "address": "a", "city": "c",
                                 "postal_code": "p"}],
                     customer_orders=[_order(1)],
                     order_details=[_line(1, 1, 1, 7), _line(2, 1, 1, 5)],
                     requests=[request(1, "update_order_status", T0, order_id=1, status="Zakończone"),
                               request(2, "update_order_status", T0, order_id=1, status="Opłacone"),
                               request(3, "update_order_status", T0, order_id=1, status="Zakończone")])
    rows = triggers.deduct_completed_orders(t).report.collect()
    assert [(r.product_id, r.deducted, r.new_stock) for r in rows] == [(1, 24, -14)]


def test_cascade_delete_of_products_follows_reference_rules(spark):
    from joinery.operators.procedures import cascade_delete_rows
    t = build_tables(
        spark, products=[_product(1), _product(2), _product(3)],
        customer_orders=[_order(1)],
        order_details=[_line(1, 1, 1, 2), _line(2, 1, 2, 1), _line(2, 1, 3, 5)],  # id 2 reused
        products_details=[{"product_id": 1, "component_id": 9, "quantity": 2,
                           "unit_price": D("1.00")}],
        production_orders=[{"production_order_id": 5, "order_detail_id": None, "order_date": T0,
                            "product_id": 3, "quantity": 1, "status": "Planowane"}])
    roots = spark.createDataFrame([(1,), (2,), (3,)], "product_id bigint")
    outcome = cascade_delete_rows(t, "products", roots)
    report = {r.root: (r.deleted, r.reason, r.order_details_deleted)
              for r in outcome.report.collect()}
    assert report == {1: (True, None, 1), 2: (True, None, 1),
                      3: (False, "held_by_production_order", 0)}
    left_lines = sorted((r.order_detail_id, r.product_id)
                        for r in outcome.tables["order_details"].collect())
    assert left_lines == [(2, 3)]
    assert outcome.tables["products_details"].count() == 0
    assert sorted(r.product_id for r in outcome.tables["products"].collect()) == [3]
    (order,) = outcome.tables["customer_orders"].collect()
    line = _line(2, 1, 3, 5)
    total = line["quantity"] * line["unit_price"]
    assert order.price == total - round(total * order.discount / 100, 2)
