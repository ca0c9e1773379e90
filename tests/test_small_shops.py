"""Jobs over whole sets of tables, checked on a few rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from joinery.plans import alternate, functions, month_end, whole_orders
from joinery.sources.store import Store
from joinery.sources.texts import load_texts
from tests.builders import build_tables, request

OLD, NEW = dt.datetime(2023, 5, 1), dt.datetime(2024, 12, 5)


def customer(key):
    return {"customer_id": key, "type": 0, "address": "Rynek 1", "city": "Opole", "postal_code": "45-001"}


def person(key):
    return {"customer_id": key, "firstname": "Ewa", "lastname": "Lis", "email": f"e{key}@example.com"}


def order(key, customer_id, date, price="6.00"):
    return {"order_id": key, "customer_id": customer_id, "order_date": date, "planed_ready_date": date, "discount": Decimal(0),
            "price": Decimal(price), "status": "Nowe"}


def line(key, order_id, product_id=1, quantity=2):
    return {"order_detail_id": key, "order_id": order_id, "product_id": product_id, "quantity": quantity,
            "unit_price": Decimal(3), "status": "Oczekuje"}


def product(key, name="Fotel A", stock=10):
    return {"product_id": key, "name": name, "production_cost": Decimal(2), "units_per_day": 4, "unit_price": Decimal(3),
            "units_in_stock": stock}


def payment(key, order_id, status="Anulowana"):
    return {"payment_id": key, "order_id": order_id, "price": Decimal(1), "payment_date": OLD, "status": status}


@pytest.fixture(scope="module")
def shop(spark):
    return build_tables(
        spark, customers=[customer(k) for k in (1, 2, 3, 4)], individual_customers=[person(k) for k in (1, 2, 3, 4)],
        products=[product(1), product(2, "Biurko B", -1)],
        customer_orders=[order(1, 1, OLD), order(2, 1, OLD), order(3, 2, OLD), order(4, 2, OLD), order(5, 3, OLD), order(6, 3, NEW)],
        order_details=[line(1, 1), line(2, 1), line(3, 1, 2), line(4, 3), line(5, 99)], payments=[payment(1, 4), payment(2, 99)])


def test_dormant_customers_go_with_all_they_have(shop):
    out = alternate.delete_dormant_customers(shop)
    assert sorted(map(tuple, out.report.collect())) == [(1, True, 2, 2), (2, False, 0, 0), (4, True, 0, 0)]
    keys = lambda name, key: sorted(r[key] for r in out.tables[name].collect())
    assert keys("customers", "customer_id") == [2, 3] and keys("kept_customers", "customer_id") == [2]
    assert keys("orders", "order_id") == [3, 4, 5, 6] and keys("order_details", "order_id") == [3]


def test_texts_that_do_not_fit(spark):
    names = build_tables(spark)["products"].columns
    texts = spark.createDataFrame([
        ("1", "Fotel", "2.00", "4", "3.50", "-7"), ("2", "12", "2.005", "4", "3.5", "1x"), ("2", "12", "2.005", "4", "3.5", "1x"),
        ("3", None, None, "99999999999999999999", "123456789.00", "7")], ", ".join(f"{n} string" for n in names))
    dates = spark.createDataFrame([("1", "5", "2024-02-30", "2024-02-29", "1", "0"), ("2", "5", "2024-02-01", "2024-02-29", "1", "0")],
                                  ", ".join(f"{n} string" for n in build_tables(spark)["production"].columns))
    out = load_texts({"products": texts, "production": dates})
    assert sorted(map(tuple, out.report.collect())) == [
        ("production", "production_start", 1, "2024-02-30", "not_a_date"),
        ("products", "production_cost", 2, "2.005", "out_of_range"), ("products", "unit_price", 3, "123456789.00", "out_of_range"),
        ("products", "units_in_stock", 2, "1x", "not_a_number"), ("products", "units_per_day", 3, "99999999999999999999", "out_of_range")]
    assert [tuple(r) for r in out.tables["products"].collect()] == [(1, "Fotel", Decimal("2.00"), 4, Decimal("3.50"), -7)]
    assert out.tables["rejected_products"].count() == 3 and out.tables["production"].count() == 1


def test_functions_in_sql(spark, shop):
    functions.register_functions(shop)
    row = spark.sql("""SELECT discount_amount(0.50, 1.00), order_total(1), order_total(77), last_payment_date(4), availability(1, 10),
                              availability(1, 11), availability(2, 0), availability(7, 1), production_days(1, 5), production_days(7, 5)""")
    assert tuple(row.first()) == (Decimal("0.01"), Decimal("18.00"), Decimal("0.00"), None, "Dostępny", "Częściowo dostępny",
                                  "Niedostępny", "Niedostępny", 2, None)
    report = spark.sql("SELECT * FROM orders_report(TIMESTAMP_NTZ'2024-12-05 00:00:00', TIMESTAMP_NTZ'2024-12-05 00:00:00')")
    assert [tuple(r)[::5] for r in report.collect()] == [(6, 0)]


def test_orders_are_placed_whole(spark, tmp_path, shop):
    create = lambda i, key: request(i, "create_order", NEW, order_id=key, customer_id=1, event_date=NEW, ready_date=NEW)
    add = lambda i, key, units: request(i, "add_order_line", NEW, order_id=key, order_detail_id=100 + i, product_id=1,
                                        quantity=units, unit_price=Decimal(4))
    t = shop.replace(requests=build_tables(spark, requests=[
        create(1, 50), add(2, 50, 3), add(3, 50, 1), create(4, 51), add(5, 51, 3), add(6, 51, 11), create(7, 52), add(8, 1, 1)])["requests"])
    store = Store.create(t, str(tmp_path), ["customer_orders", "order_details"], buckets=2)
    report, rejected = whole_orders.take_orders(store, t, "december")
    assert sorted(map(tuple, report.collect())) == [
        (50, True, None, None, 2, Decimal("16.00")), (51, False, 6, "insufficient_stock", 2, None), (52, True, None, None, 0, Decimal("0.00"))]
    assert sorted((r.request_id, r.reason) for r in rejected.collect()) == [(i, "insufficient_stock") for i in (4, 5, 6)]
    assert sorted(r.order_id for r in store.read("customer_orders").collect()) == [1, 2, 3, 4, 5, 6, 50, 52]
    assert sorted(r.order_detail_id for r in store.read("order_details").collect()) == [1, 2, 3, 4, 5, 102, 103]


def test_month_end(spark, tmp_path, shop):
    calls = [request(1, "add_order_line", NEW, order_id=6, order_detail_id=70, product_id=1, quantity=4),
             request(2, "increase_stock", NEW, product_id=2, quantity=5), request(3, "increase_stock", NEW, product_id=9, quantity=5)]
    t = shop.replace(requests=build_tables(spark, requests=calls)["requests"])
    run = lambda: {r[0]: tuple(r)[1:] for r in month_end.month_end_run(t, str(tmp_path)).collect()}
    first = run()
    assert first == {"Fotele": (1, 4, Decimal("12.00"), Decimal("12.00"), 6, Decimal("12.00")),
                     "Biurka": (0, 0, Decimal("0.00"), Decimal("0.00"), 4, Decimal("8.00"))}
    assert run() == first
