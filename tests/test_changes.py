"""Change feeds, what follows from them, and stores that are changed bucket by bucket."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql.types import StructField, StructType

from joinery import schema
from joinery.operators import changes
from joinery.plans.corrections import correct
from joinery.sources.store import Store
from tests.builders import build_tables

DAY = dt.datetime(2024, 1, 1)


def order(order_id, price="0.00", discount="0.00", status="Nowe"):
    return {"order_id": order_id, "customer_id": 1, "order_date": DAY, "planed_ready_date": DAY, "discount": Decimal(discount),
            "price": Decimal(price), "status": status}


def line(key, order_id, quantity=1, price="10.00", product_id=1, status="Oczekuje"):
    return {"order_detail_id": key, "order_id": order_id, "product_id": product_id, "quantity": quantity,
            "unit_price": Decimal(price), "status": status}


def product(key, stock):
    return {"product_id": key, "name": "Fotel", "production_cost": Decimal(1), "units_per_day": 1, "unit_price": Decimal(10),
            "units_in_stock": stock}


def production_order(key, quantity, status="Planowane", product_id=1, line=None):
    return {"production_order_id": key, "order_detail_id": line, "order_date": DAY, "product_id": product_id,
            "quantity": quantity, "status": status}


def output(run, key, quantity):
    return {"production_id": run, "production_order_id": key, "quantity": quantity, "status": "Zakończone"}


def feed(spark, table, *pairs):
    """A feed from pairs of rows, either of which may be None."""
    kind = schema.struct(table)
    row = lambda r: r and tuple(r.get(name) for name in kind.names)
    return spark.createDataFrame([(row(a), row(b)) for a, b in pairs],
                                 StructType([StructField("before", kind), StructField("after", kind)]))


@pytest.fixture(scope="module")
def shop(spark):
    return build_tables(
        spark, customer_orders=[order(1, "30.00"), order(2, "9.50", "5.00"), order(2, "9.50", "5.00"), order(3, "10.00")],
        order_details=[line(11, 1), line(12, 1, 2), line(12, 1, 2), line(21, 2), line(31, 3)],
        products=[product(1, 5), product(2, 0)], production_orders=[production_order(7, 4), production_order(8, 9, "Zakończone", line=31)],
        production_details=[output(1, 7, 1), output(2, 7, 2), output(1, 8, 1)],
        payments=[{"payment_id": 1, "order_id": 1, "price": Decimal(20), "payment_date": DAY, "status": "Zrealizowana"}])


def values(df):
    return sorted(tuple(r)[:3] + (r.old_value, r.new_value) for r in df.collect())


def test_lines_deleted_changed_and_moved(spark, shop):
    cases = [((line(12, 1, 2), None), [(1, "30.00", "10.00")]),
             ((line(31, 3), None), [(3, "10.00", "0.00")]),
             ((line(11, 1), line(11, 2)), [(2, "9.50", "19.00")]),  # its old order keeps its price
             ((line(21, 2), line(21, 2, 4)), [(2, "9.50", "38.00")]),
             ((None, line(13, 1)), [(1, "30.00", "40.00")]),
             ((None, line(14, 99)), [])]
    for pair, want in cases:
        got = changes.value_changes({"customer_orders": changes.reprice(shop, feed(spark, "order_details", pair))})
        assert values(got) == [("customer_orders", key, "price", old, new) for key, old, new in want if old != new]


def test_output_corrected_and_new(spark, shop):
    rows = feed(spark, "production_details", (output(2, 7, 2), output(2, 7, 3)), (None, output(5, 99, 9)))
    assert values(changes.value_changes(changes.receive(shop, rows))) == [
        ("production_orders", 7, "status", "Planowane", "Zakończone"), ("products", 1, "units_in_stock", "5", "8")]


def test_completed_paid_and_ready(spark, shop):
    done = feed(spark, "customer_orders", (order(1, "30.00"), order(1, "30.00", status="Zakończone")),
                (order(3, status="Zakończone"), order(3, "1.00", status="Zakończone")))
    assert values(changes.value_changes({"products": changes.deduct_completed(shop, done)})) == [
        ("products", 1, "units_in_stock", "5", "2")]
    pay = lambda key, order_id, amount: (None, {"payment_id": key, "order_id": order_id, "price": Decimal(amount),
                                                "payment_date": DAY, "status": "Zrealizowana"})
    paid = changes.mark_paid(shop, feed(spark, "payments", pay(2, 1, 10), pay(3, 2, 9)))
    assert values(changes.value_changes({"customer_orders": paid})) == [("customer_orders", 1, "status", "Nowe", "Opłacone")]
    ready = changes.mark_ready(shop, feed(spark, "production_details", (None, output(3, 7, 1)), (None, output(3, 8, 1))))
    assert values(changes.value_changes({"order_details": ready})) == [("order_details", 31, "status", "Oczekuje", "Gotowe")]


def test_feed_between_versions_leads_from_one_to_the_other(spark):
    rng = random.Random(5)
    version = lambda: [(rng.randrange(6), rng.choice([None, "a", "b", "c"])) for _ in range(rng.randrange(14))]
    for _ in range(6):
        old, new = (spark.createDataFrame(version(), "id long, value string") for _ in range(2))
        found = changes.table_changes(old, new, "id")
        assert set(changes.changed_table(old, found).collect()) == set(new.collect())
        assert all(r.before != r.after for r in found.collect())
        kept = {r.before.id for r in found.collect() if r.before and not r.after}
        assert not kept & {r.after.id for r in found.collect() if r.after and not r.before}


def test_store_writes_only_the_buckets_concerned(spark, tmp_path, shop):
    names = ["customer_orders", "order_details", "products", "production_orders", "production_details"]
    store = Store.create(shop, str(tmp_path), names, buckets=4)
    before = {name: {e["path"] for e in store._current(name)} for name in names}
    rows = sorted(map(repr, store.read("order_details").collect()))
    assert rows == sorted(map(repr, shop["order_details"].collect()))
    correct_once = lambda: values(correct(store, "recount", feed(spark, "order_details", (line(12, 1, 2), None)),
                                          feed(spark, "production_details", (output(2, 7, 2), output(2, 7, 3)))))
    first = correct_once()
    assert first == [("customer_orders", 1, "price", "30.00", "10.00"), ("production_orders", 7, "status", "Planowane", "Zakończone"),
                     ("products", 1, "units_in_stock", "5", "8")]
    after = {name: {e["path"] for e in store._current(name)} for name in names}
    assert {name: len(after[name] - before[name]) for name in names} == dict.fromkeys(names, 1)
    assert correct_once() == first and after == {name: {e["path"] for e in store._current(name)} for name in names}
    assert sorted(r.order_detail_id for r in store.read("order_details").collect()) == [11, 21, 31]
    assert store.read("products").where("product_id = 1").first().units_in_stock == 8


def test_empty_buckets_are_known_without_a_folder(spark, tmp_path, shop):
    store = Store.create(shop, str(tmp_path), ["products", "payments"], buckets=5)
    store.apply("none left", {"payments": feed(spark, "payments", (shop["payments"].first().asDict(), None))})
    for name, rows in (("products", 2), ("payments", 0)):
        found = store._current(name)
        assert len(found) == 5 and all((e["rows"] != 0) == os.path.isdir(e["path"]) for e in found)
        assert store.read(name).count() == rows


def test_only_rows_with_new_values_are_searched_for_copies(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d")], "id long, value string")
    found = changes.revised(table, "id", spark.createDataFrame([(1, "b"), (3, "b"), (None, "b")], "id long, value string"))
    assert [(tuple(r.before), tuple(r.after)) for r in found.collect()] == [((1, "a"), (1, "b"))]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi")


def test_a_change_that_fails_is_seen_in_no_table(spark, tmp_path, shop):
    store = Store.create(shop, str(tmp_path), ["order_details", "products"], buckets=2)
    good = feed(spark, "order_details", (line(11, 1), None))
    bad = feed(spark, "products", (product(1, 5), product(1, 6))).selectExpr("before", "IF(before IS NULL, after, raise_error('lost')) AS after")
    with pytest.raises(Exception, match="lost"):
        store.apply("broken", {"order_details": good, "products": bad})
    assert store.read("order_details").count() == 5 and not store.applied("broken")
    assert store.apply("mended", {"order_details": good})["order_details"] and store.read("order_details").count() == 4
