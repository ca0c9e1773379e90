"""Bulk results equal applying calls one at a time, on random call logs (hypothesis)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from joinery.functions.frames import running_total
from joinery.operators import procedures
from tests.builders import build_tables, request

T0 = dt.datetime(2024, 12, 1)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# One product is picked far more often than the others, as in the stored data.
calls = st.lists(st.tuples(st.sampled_from([1, 1, 1, 1, 2, 3]),
                           st.one_of(st.none(), st.integers(-2, 9))), min_size=1, max_size=40)
stocks = st.fixed_dictionaries({1: st.integers(-3, 25), 2: st.integers(-3, 25),
                                3: st.integers(-3, 25)})


def _products(stock):
    return [{"product_id": p, "name": f"Krzesło {p}", "production_cost": D("1.00"),
             "units_per_day": 1, "unit_price": D("10.00"), "units_in_stock": s}
            for p, s in stock.items()]


@SETTINGS
@given(calls=calls, slices=st.integers(1, 5))
def test_running_total_equals_prefix_sums(spark, calls, slices):
    rows = [(i + 1, p, q) for i, (p, q) in enumerate(calls)]
    df = spark.createDataFrame(rows, "request_id bigint, product_id bigint, quantity bigint")
    got = {r.request_id: r.before for r in running_total(
        df, "product_id", "request_id", "quantity", "before", slices=slices).collect()}
    expected, seen = {}, {}
    for rid, p, q in rows:
        expected[rid] = seen.get(p, 0)
        seen[p] = seen.get(p, 0) + (q or 0)
    assert got == expected


@SETTINGS
@given(calls=calls, stock=stocks)
def test_allocation_equals_one_line_at_a_time(spark, calls, stock):
    log = [request(i + 1, "add_order_line", T0, order_id=1, order_detail_id=100 + i,
                   product_id=p, quantity=q) for i, (p, q) in enumerate(calls)]
    t = build_tables(spark, products=_products(stock), requests=log,
                     customer_orders=[{"order_id": 1, "customer_id": 1, "order_date": T0,
                                       "planed_ready_date": T0, "collect_date": None,
                                       "discount": D("0.00"), "price": D("0.00"),
                                       "status": "Nowe"}])
    got = {r.request_id: (r.accepted, r.stock_before, r.allocated, r.shortfall)
           for r in procedures.add_order_lines(t).report.collect()}
    left, expected = dict(stock), {}
    for i, (p, q) in enumerate(calls):
        if q is None or q < 0:
            expected[i + 1] = (False, None, None, None)
            continue
        before = left[p]
        take = min(q, max(before, 0))
        expected[i + 1] = (True, before if before <= 0 else max(before, 0), take,
                           max(q - before, 0))
        left[p] -= take
    assert got == expected


@SETTINGS
@given(calls=calls, stock=stocks)
def test_withdrawals_equal_one_call_at_a_time(spark, calls, stock):
    log = [request(i + 1, "decrease_stock", T0, product_id=p, quantity=q)
           for i, (p, q) in enumerate(calls)]
    t = build_tables(spark, products=_products(stock), requests=log)
    got = {r.request_id: (r.accepted, r.stock_before, r.stock_after)
           for r in procedures.decrease_stock(t).report.collect()}
    left, expected = dict(stock), {}
    for i, (p, q) in enumerate(calls):
        if q is None or q < 0:
            expected[i + 1] = (False, None, None)
        elif left[p] >= q:
            expected[i + 1] = (True, left[p], left[p] - q)
            left[p] -= q
        else:
            expected[i + 1] = (False, left[p], left[p])
    assert got == expected


money = st.decimals(min_value=D("-99999.99"), max_value=D("9999999.99"), places=2,
                    allow_nan=False, allow_infinity=False)


@SETTINGS
@given(rows=st.lists(st.tuples(money.filter(lambda v: v >= 0), money,
                               money.filter(lambda v: v > 0)), min_size=1, max_size=40))
def test_prorate_rounds_exactly(spark, rows):
    from decimal import ROUND_HALF_UP
    from pyspark.sql import functions as F
    from joinery.functions.money import prorate
    # Constructed exact half cents: 1.00 × 0.01 / 2.00 = 0.005 and its negative.
    rows = rows + [(D("1.00"), D("0.01"), D("2.00")), (D("1.00"), D("-0.01"), D("2.00")),
                   (D("3.00"), D("0.05"), D("6.00"))]
    df = spark.createDataFrame(rows, "a decimal(12,2), p decimal(18,2), w decimal(28,2)")
    got = [r.v for r in df.select(prorate(F.col("a"), F.col("p"), F.col("w")).alias("v")).collect()]
    expected = []
    for a, p, w in rows:
        q = a * p / w
        expected.append((abs(q).quantize(D("0.01"), rounding=ROUND_HALF_UP)) * (1 if q >= 0 else -1))
    assert got == expected
