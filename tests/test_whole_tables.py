"""Accounts, repairs and the nine-table load against plain Python over the stored tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest

from joinery import schema
from joinery.operators.accounts import customer_accounts
from joinery.operators.orders import customer_balances, order_totals
from joinery.operators.repair import repair_references
from joinery.plans.alternate import load_alternate_schema
from joinery.sources.tables import Tables
from tests.builders import build_tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def small(spark):
    return Tables.load(spark, data_dir("sf0.001"))


def test_accounts_follow_chains_of_shared_marks(tables):
    owner = {r.customer_id: r.customer_id for r in tables["customers"].collect()}

    def root(n):
        while owner[n] != n:
            n = owner[n]
        return n

    holders = defaultdict(list)
    for r in tables["individual_customers"].collect() + tables["company_customers"].collect():
        for mark in ((r.email or "").strip().lower(), getattr(r, "nip", None)):
            if mark and r.customer_id in owner:
                holders[mark].append(r.customer_id)
    for group in holders.values():
        for other in group[1:]:
            low, high = sorted((root(group[0]), root(other)))
            owner[high] = low
    expected = defaultdict(lambda: [0, 0, 0, 0, 0])
    for b in customer_balances(tables).collect():
        values = (1, b.orders_count, b.ordered_total, b.paid_amount, b.outstanding_amount)
        expected[root(b.customer_id)] = [x + y for x, y in zip(expected[root(b.customer_id)], values)]
    outcome = customer_accounts(tables)
    assert {r[0]: list(r[1:]) for r in outcome.report.collect()} == expected
    assert max(v[0] for v in expected.values()) > 1
    assert {tuple(r) for r in outcome.tables["customer_accounts"].collect()} == {(n, root(n)) for n in owner}


def test_repair_removes_until_every_reference_holds(small):
    rows = {name: [r.asDict() for r in small[name].collect()] for name in schema.DOMAIN_TABLES}
    left, orphans, first = dict(rows), set(), True
    while True:
        lost = {}
        for child, column, parent, key in schema.FOREIGN_KEYS:
            keys = {r[key] for r in left[parent]}
            lost.setdefault(child, set()).update(
                i for i, r in enumerate(left[child]) if r[column] is not None and r[column] not in keys)
        if first:
            orphans = {(name, _key(name, rows[name][i])) for name, places in lost.items() for i in places}
            first = False
        if not any(lost.values()):
            break
        left = {name: [r for i, r in enumerate(part) if i not in lost.get(name, ())]
                for name, part in left.items()}
    outcome = repair_references(small)
    expected = set()
    for name in rows:
        gone = Counter(_key(name, r) for r in rows[name])
        gone.subtract(_key(name, r) for r in left[name])
        expected |= {(name, key, n, (name, key) in orphans) for key, n in gone.items() if n}
    assert {tuple(r) for r in outcome.report.collect()} == expected
    assert {e[3] for e in expected} == {True, False}
    for name in rows:
        assert outcome.tables[name].count() == len(left[name])
    lost = ({r["order_id"] for r in rows["order_details"] if r not in left["order_details"]}
            & {r["order_id"] for r in left["customer_orders"]})
    totals = {r.order_id: r.order_total for r in order_totals(
        small.replace(order_details=outcome.tables["order_details"])).collect()}
    assert {r.order_id: r.price for r in outcome.tables["customer_orders"].collect()} == {
        r["order_id"]: totals[r["order_id"]] if r["order_id"] in lost else r["price"]
        for r in left["customer_orders"]}


def test_new_prices_after_a_repair_read_the_lines_once(small):
    plan = repair_references(small).tables["customer_orders"]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [order_detail_id#") == 1


def _key(table, row):
    return "|".join(str(row[c]) for c in schema.PRIMARY_KEYS[table])


def test_nine_table_load_sorts_rows_by_what_is_wrong(spark):
    ok = {"address": "a", "city": "c", "postal_code": "p"}
    order = {"order_date": None, "discount": D(0), "price": D(0)}
    outcome = load_alternate_schema(build_tables(
        spark,
        customers=[{"customer_id": 1, **ok}, {"customer_id": 2, **ok, "address": "a" * 256}],
        company_customers=[{"customer_id": n, "name": "n", "nip": 1, "email": "e"} for n in (1, 2)],
        products_details=[{"product_id": 5, "component_id": 7, "quantity": 1}],
        customer_orders=[{"order_id": 1, "customer_id": 1, **order}],
        order_details=[{"order_detail_id": n, "order_id": 1, "product_id": 5, "quantity": n} for n in (1, 1, 2)]))
    report = {r[0]: tuple(r[1:]) for r in outcome.report.collect()}
    assert report["customers"] == (2, 1, 1, 0)
    assert report["components"] == (1, 1, 0, 0)
    assert report["orders"] == (1, 0, 1, 0)
    assert report["order_details"] == report["products_details"] == (1, 0, 0, 1)
    assert report["payments"] == (0, 0, 0, 0) and len(report) == 9
    assert [r.quantity for r in outcome.tables["rejected_order_details"].collect()] == [3]
