"""Order and payment reports.

Conventions shared by all of them: exact repeated rows count once (order headers and payments
promise that a repeated key is a copy, so one row per key is kept); statuses are compared exactly,
so a misspelt status never matches a label; money stays decimal end to end.

Two meanings of "paid" are kept apart on purpose: balances count every payment that is not
exactly cancelled, while status rules and the last-payment date count only settled payments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinery import labels
from joinery.functions.calendar import day_boundaries
from joinery.functions.frames import conform
from joinery.functions.money import percent_of, prorate, round_cents
from joinery.operators.customers import customer_directory, customers_all
from joinery.sources.tables import Tables

# Aggregates over payments and lines -------------------------------------------------------------


def paid_not_cancelled(t: Tables) -> DataFrame:
    """Per order: the sum of its payments whose status is not exactly cancelled."""
    return (t.payments_once(F.col("status") != labels.PAYMENT_CANCELLED)
            .groupBy("order_id").agg(F.sum("price").alias("paid_amount")))


def settled_totals(t: Tables) -> DataFrame:
    """Per order: the sum of its settled payments."""
    return (t.payments_once(F.col("status") == labels.PAYMENT_SETTLED)
            .groupBy("order_id").agg(F.sum("price").alias("settled_total")))


def line_subtotals(lines: DataFrame) -> DataFrame:
    """Per order: Σ quantity × unit_price over the given lines."""
    return lines.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("subtotal"))


def with_line_total(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "line_total", (F.col("quantity") * F.col("unit_price")).cast("decimal(18,2)"))


# Views ------------------------------------------------------------------------------------------

HISTORY_COLUMNS = (
    "customer_id bigint, customer_type string, customer_name string, order_id bigint, "
    "order_date timestamp_ntz, year int, quarter int, month int, discount decimal(3,2), "
    "order_total decimal(12,2), paid_amount decimal(20,2), outstanding_amount decimal(21,2)"
)


def customer_order_history(t: Tables) -> DataFrame:
    """Orders of known customers with calendar parts, stored total, paid and outstanding.

    Paid stays NULL when no payment counts; outstanding then equals the total.
    """
    people = customers_all(t).select("customer_id", "customer_type", "customer_name")
    out = (t.orders_once().join(paid_not_cancelled(t), "order_id", "left")
           .join(people, "customer_id", "inner")
           .select("customer_id", "customer_type", "customer_name", "order_id", "order_date",
                   F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"),
                   F.month("order_date").alias("month"), "discount",
                   F.col("price").alias("order_total"), "paid_amount",
                   (F.col("price") - F.coalesce(F.col("paid_amount"), F.lit(0)))
                   .alias("outstanding_amount")))
    return conform(out, HISTORY_COLUMNS)


PENDING_COLUMNS = (
    "order_id bigint, order_date timestamp_ntz, planed_ready_date timestamp_ntz, status string, "
    "customer_id bigint, customer_name string, price decimal(12,2), discount decimal(3,2)"
)


def pending_orders(t: Tables) -> DataFrame:
    """Orders exactly new or in progress of known customers, earliest ready date first."""
    names = customer_directory(t).select(
        "customer_id", F.col("name_or_company").alias("customer_name"))
    out = (t.orders_once(F.col("status").isin(*labels.OPEN_ORDER_STATUSES))
           .join(names, "customer_id", "inner"))
    return conform(out, PENDING_COLUMNS).orderBy("planed_ready_date", "order_id")


ORDER_LINES_COLUMNS = (
    "order_id bigint, order_date timestamp_ntz, order_detail_id bigint, product_id bigint, "
    "product_name string, quantity bigint, unit_price decimal(10,2), line_total decimal(18,2), "
    "detail_status string, order_status string"
)


def order_lines(t: Tables) -> DataFrame:
    """Lines of known orders and known products with their value before any discount."""
    orders = t.orders_once().select("order_id", "order_date", F.col("status").alias("order_status"))
    products = t["products"].select("product_id", F.col("name").alias("product_name"))
    out = (with_line_total(t.lines_once("order_id")).withColumnRenamed("status", "detail_status")
           .join(orders, "order_id", "inner").join(products, "product_id", "inner"))
    return conform(out, ORDER_LINES_COLUMNS)


REVENUE_COLUMNS = (
    "order_detail_id bigint, order_id bigint, product_id bigint, product_name string, "
    "quantity bigint, unit_price decimal(10,2), line_total decimal(18,2), "
    "net_line_total decimal(18,2), status string"
)


def revenue_lines(t: Tables, products: DataFrame | None = None) -> DataFrame:
    """Lines with their share of the stored order price, plus the order date.

    ``products`` gives each product_id the columns that the lines take on, by default its name.  It is
    joined first; one shuffle by order then serves the dedupe, the sum per order and the order headers.
    """
    if products is None:
        products = t["products"].select("product_id", F.col("name").alias("product_name"))
    orders = t.orders_once().select("order_id", "order_date", "price")
    lines = t["order_details"].join(products, "product_id").repartition("order_id")
    lines = t.spread(lines, "order_id").dropDuplicates()
    lines = with_line_total(lines).join(orders, "order_id")
    order_sum = F.sum("line_total").over(Window.partitionBy("order_id"))
    return lines.withColumn(
        "net_line_total",
        F.coalesce(prorate(F.col("price"), F.col("line_total"), order_sum), F.lit(0)))


def order_line_revenue(t: Tables) -> DataFrame:
    """Each order's stored price spread over its lines in proportion to line value.

    Each line is rounded to cents on its own; remainders are not redistributed, and the
    discount is never read.
    """
    return conform(revenue_lines(t), REVENUE_COLUMNS)


BALANCE_COLUMNS = (
    "order_id bigint, customer_type string, customer_name string, order_date timestamp_ntz, "
    "planed_ready_date timestamp_ntz, collect_date timestamp_ntz, status string, "
    "discount decimal(3,2), order_total decimal(12,2), paid_amount decimal(20,2), "
    "outstanding_amount decimal(21,2)"
)


def order_balance_rows(t: Tables) -> DataFrame:
    """Every order with paid (not cancelled, 0 when none) and outstanding amounts."""
    paid = F.coalesce(F.col("paid_amount"), F.lit(0)).cast("decimal(20,2)")
    return (t.orders_once().join(paid_not_cancelled(t), "order_id", "left")
            .withColumn("paid_amount", paid)
            .withColumn("order_total", F.col("price"))
            .withColumn("outstanding_amount", F.col("price") - F.col("paid_amount")))


def order_balances(t: Tables) -> DataFrame:
    people = customers_all(t).select("customer_id", "customer_type", "customer_name")
    out = order_balance_rows(t).join(people, "customer_id", "left")
    return conform(out, BALANCE_COLUMNS)


PAYMENT_SUMMARY_COLUMNS = (
    "payment_id bigint, order_id bigint, order_date timestamp_ntz, payment_amount decimal(10,2), "
    "payment_date timestamp_ntz, payment_status string, order_status string, days_to_payment int"
)


def payment_rows(t: Tables) -> DataFrame:
    orders = t.orders_once().select("order_id", "order_date", F.col("status").alias("order_status"))
    return (t.payments_once().join(orders, "order_id", "inner")
            .withColumn("payment_amount", F.col("price"))
            .withColumn("payment_status", F.col("status"))
            .withColumn("days_to_payment", day_boundaries(F.col("order_date"), F.col("payment_date"))))


def payment_summary(t: Tables) -> DataFrame:
    """Every payment of a known order, cancelled included, with calendar days since ordering."""
    return conform(payment_rows(t), PAYMENT_SUMMARY_COLUMNS)


REPORT_COLUMNS = (
    "order_id bigint, order_date timestamp_ntz, status string, price decimal(12,2), "
    "discount decimal(3,2), total_items bigint"
)
REPORT_START = dt.datetime(2024, 1, 1)
REPORT_END = dt.datetime(2024, 6, 30)


def orders_report(t: Tables, start: dt.datetime = REPORT_START,
                  end: dt.datetime = REPORT_END) -> DataFrame:
    """Orders with start ≤ order_date ≤ end (full timestamps), newest first, with line counts."""
    placed = F.col("order_date").between(F.lit(start), F.lit(end))
    orders = t.orders_once(placed)
    # Copies of an order do no harm in a semi join, and removing them again would sort the orders again.
    asked = t["customer_orders"].filter(placed).select("order_id")
    lines = (t.lines_once("order_id").join(asked, "order_id", "left_semi")
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("total_items")))
    out = (orders.join(lines, "order_id", "left")
           .withColumn("total_items", F.coalesce(F.col("total_items"), F.lit(0))))
    return conform(out, REPORT_COLUMNS).orderBy(F.col("order_date").desc(), "order_id")


# Order-level functions --------------------------------------------------------------------------

DISCOUNT_COLUMNS = "order_id bigint, price decimal(12,2), discount decimal(3,2), discount_amount decimal(12,2)"


def discount_amounts(t: Tables) -> DataFrame:
    """The discount of every order read as a percent: 0.15 on 1000.00 is 1.50."""
    out = t.orders_once().withColumn(
        "discount_amount", percent_of(F.col("price"), F.col("discount"), 12))
    return conform(out, DISCOUNT_COLUMNS)


TOTALS_COLUMNS = (
    "order_id bigint, subtotal decimal(28,2), discount_amount decimal(28,2), "
    "order_total decimal(12,2)"
)


def priced_orders(orders: DataFrame, lines: DataFrame, how: str = "left") -> DataFrame:
    """Orders with subtotal, percent discount (rounded first) and the total floored at zero.

    ``how`` joins them with their lines: "inner" leaves out orders without any.
    """
    subtotal = F.coalesce(F.col("subtotal"), F.lit(0)).cast("decimal(28,2)")
    out = orders.join(line_subtotals(lines), "order_id", how).withColumn("subtotal", subtotal)
    out = out.withColumn("discount_amount", percent_of(F.col("subtotal"), F.col("discount"), 28))
    return out.withColumn(
        "order_total",
        F.greatest(F.col("subtotal") - F.col("discount_amount"), F.lit(0)).cast("decimal(12,2)"))


def order_totals(t: Tables) -> DataFrame:
    """Every order's price recomputed from its lines less the discount read as a percent."""
    return conform(priced_orders(t.orders_once(), t.lines_once("order_id")), TOTALS_COLUMNS)


LAST_PAYMENT_COLUMNS = "order_id bigint, last_payment_date timestamp_ntz"


def last_payment_dates(t: Tables) -> DataFrame:
    """Every order with the date of its latest settled payment (NULL when none)."""
    last = (t.payments_once(F.col("status") == labels.PAYMENT_SETTLED)
            .groupBy("order_id").agg(F.max("payment_date").alias("last_payment_date")))
    return conform(t.orders_once().join(last, "order_id", "left"), LAST_PAYMENT_COLUMNS)


# Further reports --------------------------------------------------------------------------------

CUSTOMER_BALANCE_COLUMNS = (
    "customer_id bigint, customer_type string, customer_name string, orders_count bigint, "
    "ordered_total decimal(22,2), paid_amount decimal(30,2), outstanding_amount decimal(31,2)"
)


def customer_balances(t: Tables) -> DataFrame:
    """Per customer: orders, total ordered, paid and outstanding (zeros without orders).

    The hot customer is handled by partial aggregation before the shuffle on customer_id.
    """
    per_customer = order_balance_rows(t).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_count"), F.sum("price").alias("ordered_total"),
        F.sum("paid_amount").alias("paid_amount"),
        F.sum("outstanding_amount").alias("outstanding_amount"))
    out = customers_all(t).join(per_customer, "customer_id", "left")
    out = out.fillna(0, subset=["orders_count", "ordered_total", "paid_amount",
                                "outstanding_amount"])
    return conform(out, CUSTOMER_BALANCE_COLUMNS)


LATE_COLUMNS = (
    "order_id bigint, customer_id bigint, planed_ready_date timestamp_ntz, "
    "collect_date timestamp_ntz, days_late int, status string"
)


def late_collections(t: Tables) -> DataFrame:
    """Orders collected after their planned ready date, with calendar days late."""
    out = (t.orders_once(F.col("collect_date") > F.col("planed_ready_date"))
           .withColumn("days_late", day_boundaries(F.col("planed_ready_date"), F.col("collect_date"))))
    return conform(out, LATE_COLUMNS)


TOP_CUSTOMER_COLUMNS = (
    "rank int, customer_id bigint, customer_name string, orders_count bigint, "
    "ordered_total decimal(22,2)"
)


def top_customers_by_revenue(t: Tables, n: int = 10) -> DataFrame:
    """The n customers with the largest total stored order value, ties by smaller id.

    A top-n over a partial aggregate: each partition keeps its best n, so nothing large
    reaches one task.
    """
    known = t["customers"].select("customer_id")
    totals = (t.orders_once().join(known, "customer_id", "left_semi").groupBy("customer_id")
              .agg(F.sum("price").alias("ordered_total"), F.count(F.lit(1)).alias("orders_count")))
    top = totals.orderBy(F.col("ordered_total").desc(), "customer_id").limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("ordered_total").desc(), "customer_id")))
    names = customers_all(t).select("customer_id", "customer_name")
    out = ranked.join(names, "customer_id", "left")
    return conform(out, TOP_CUSTOMER_COLUMNS).orderBy("rank")


RECEIPT_COLUMNS = "year int, month int, status string, payments_count bigint, amount decimal(20,2)"


def cash_receipts_by_period(t: Tables) -> DataFrame:
    """Payments per calendar month and exact status: count and amount (refunds negative)."""
    out = (t.payments_once()
           .groupBy(F.year("payment_date").alias("year"), F.month("payment_date").alias("month"),
                    "status")
           .agg(F.count(F.lit(1)).alias("payments_count"), F.sum("price").alias("amount")))
    return conform(out, RECEIPT_COLUMNS)


MISMATCH_COLUMNS = (
    "order_id bigint, stored_price decimal(12,2), percent_price decimal(12,2), "
    "fraction_price decimal(28,2)"
)


def price_mismatches(t: Tables) -> DataFrame:
    """Orders whose stored price follows neither pricing rule: discount as percent or fraction."""
    priced = priced_orders(t.orders_once(), t.lines_once("order_id"))
    out = (priced
           .withColumn("stored_price", F.col("price"))
           .withColumn("percent_price", F.col("order_total"))
           .withColumn("fraction_price",
                       round_cents(F.col("subtotal") * (F.lit(1) - F.col("discount")), 28))
           .filter((F.col("stored_price") != F.col("percent_price"))
                   & (F.col("stored_price") != F.col("fraction_price"))))
    return conform(out, MISMATCH_COLUMNS)


PAID_MISMATCH_COLUMNS = (
    "order_id bigint, status string, price decimal(12,2), settled_total decimal(20,2), "
    "problem string"
)


def paid_status_mismatches(t: Tables) -> DataFrame:
    """Orders marked paid but short of settled payments, and settled orders still open."""
    settled = F.coalesce(F.col("settled_total"), F.lit(0)).cast("decimal(20,2)")
    out = (t.orders_once().join(settled_totals(t), "order_id", "left")
           .withColumn("settled_total", settled))
    problem = (
        F.when((F.col("status") == labels.ORDER_PAID) & (F.col("settled_total") < F.col("price")),
               F.lit("paid_but_short"))
        .when(F.col("status").isin(*labels.OPEN_ORDER_STATUSES)
              & (F.col("settled_total") >= F.col("price")) & (F.col("price") > 0),
              F.lit("settled_not_marked")))
    out = out.withColumn("problem", problem).filter(F.col("problem").isNotNull())
    return conform(out, PAID_MISMATCH_COLUMNS)


# Equivalent SQL (DuckDB), stating what each report returns ----------------------------------------

_CUSTOMERS_ALL = """
SELECT c.customer_id,
       coalesce(CASE WHEN i.customer_id IS NOT NULL THEN i.firstname || ' ' || i.lastname END, k.name) AS customer_name,
       CASE WHEN k.customer_id IS NOT NULL THEN 'company' ELSE 'individual' END AS customer_type
FROM customers c
LEFT JOIN individual_customers i ON i.customer_id = c.customer_id
LEFT JOIN company_customers k ON k.customer_id = c.customer_id
"""

CUSTOMER_ORDER_HISTORY_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM customer_orders),
paid AS (SELECT order_id, sum(price) AS paid_amount FROM (SELECT DISTINCT * FROM payments)
         WHERE status <> 'Anulowana' GROUP BY order_id),
ca AS ({_CUSTOMERS_ALL})
SELECT o.customer_id, ca.customer_type, ca.customer_name, o.order_id, o.order_date,
       year(o.order_date) AS year, quarter(o.order_date) AS quarter, month(o.order_date) AS month,
       o.discount, o.price AS order_total, paid.paid_amount,
       o.price - coalesce(paid.paid_amount, 0) AS outstanding_amount
FROM o JOIN ca ON ca.customer_id = o.customer_id LEFT JOIN paid ON paid.order_id = o.order_id
"""

PENDING_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders),
d AS (SELECT c.customer_id,
             CASE WHEN i.customer_id IS NOT NULL THEN i.firstname || ' ' || i.lastname
                  WHEN k.customer_id IS NOT NULL THEN k.name END AS customer_name
      FROM customers c
      LEFT JOIN individual_customers i ON i.customer_id = c.customer_id
      LEFT JOIN company_customers k ON k.customer_id = c.customer_id)
SELECT o.order_id, o.order_date, o.planed_ready_date, o.status, o.customer_id, d.customer_name,
       o.price, o.discount
FROM o JOIN d ON d.customer_id = o.customer_id
WHERE o.status IN ('Nowe', 'Realizowane')
ORDER BY o.planed_ready_date, o.order_id
"""

ORDER_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details), o AS (SELECT DISTINCT * FROM customer_orders)
SELECT o.order_id, o.order_date, l.order_detail_id, l.product_id, p.name AS product_name,
       l.quantity, l.unit_price, CAST(l.quantity * l.unit_price AS DECIMAL(18,2)) AS line_total,
       l.status AS detail_status, o.status AS order_status
FROM l JOIN o ON o.order_id = l.order_id JOIN products p ON p.product_id = l.product_id
"""

# Net shares in whole cents: with price p, line total l and line sum s > 0 (all in cents),
# the share rounded half away from zero is sign(p·l) · ((2|p·l| + s) // 2s).
REVENUE_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details), o AS (SELECT DISTINCT * FROM customer_orders),
x AS (SELECT l.order_detail_id, l.order_id, l.product_id, p.name AS product_name, l.quantity,
             l.unit_price, CAST(l.quantity * l.unit_price AS DECIMAL(18,2)) AS line_total,
             l.status, o.price, o.order_date
      FROM l JOIN products p ON p.product_id = l.product_id JOIN o ON o.order_id = l.order_id),
y AS (SELECT x.*, sum(line_total) OVER (PARTITION BY order_id) AS s FROM x),
z AS (SELECT y.*, CAST(price * 100 AS HUGEINT) * CAST(line_total * 100 AS HUGEINT) AS n,
             CAST(s * 100 AS HUGEINT) AS w FROM y)
SELECT z.*,
       CASE WHEN s > 0
            THEN CAST(CAST(sign(n) * ((2 * abs(n) + w) // (2 * w)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))
            ELSE CAST(0 AS DECIMAL(18,2)) END AS net_line_total
FROM z
"""

ORDER_LINE_REVENUE_SQL = f"""
SELECT order_detail_id, order_id, product_id, product_name, quantity, unit_price, line_total,
       net_line_total, status
FROM ({REVENUE_LINES_SQL})
"""

ORDER_BALANCES_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM customer_orders),
paid AS (SELECT order_id, sum(price) AS paid_amount FROM (SELECT DISTINCT * FROM payments)
         WHERE status <> 'Anulowana' GROUP BY order_id),
ca AS ({_CUSTOMERS_ALL})
SELECT o.order_id, ca.customer_type, ca.customer_name, o.order_date, o.planed_ready_date,
       o.collect_date, o.status, o.discount, o.price AS order_total,
       coalesce(paid.paid_amount, 0) AS paid_amount,
       o.price - coalesce(paid.paid_amount, 0) AS outstanding_amount
FROM o LEFT JOIN paid ON paid.order_id = o.order_id LEFT JOIN ca ON ca.customer_id = o.customer_id
"""

PAYMENT_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders), p AS (SELECT DISTINCT * FROM payments)
SELECT p.payment_id, p.order_id, o.order_date, p.price AS payment_amount, p.payment_date,
       p.status AS payment_status, o.status AS order_status,
       datediff('day', CAST(o.order_date AS DATE), CAST(p.payment_date AS DATE)) AS days_to_payment
FROM p JOIN o ON o.order_id = p.order_id
"""

ORDERS_REPORT_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders),
n AS (SELECT order_id, count(*) AS total_items FROM (SELECT DISTINCT * FROM order_details) GROUP BY order_id)
SELECT o.order_id, o.order_date, o.status, o.price, o.discount, coalesce(n.total_items, 0) AS total_items
FROM o LEFT JOIN n ON n.order_id = o.order_id
WHERE o.order_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-06-30 00:00:00'
ORDER BY o.order_date DESC, o.order_id
"""

DISCOUNT_AMOUNTS_SQL = """
SELECT order_id, price, discount, CAST(round(price * discount * 0.01, 2) AS DECIMAL(12,2)) AS discount_amount
FROM (SELECT DISTINCT * FROM customer_orders)
"""

_TOTALS = """
WITH o AS (SELECT DISTINCT * FROM customer_orders),
s AS (SELECT order_id, sum(quantity * unit_price) AS subtotal
      FROM (SELECT DISTINCT * FROM order_details) GROUP BY order_id),
t AS (SELECT o.*, CAST(coalesce(s.subtotal, 0) AS DECIMAL(28,2)) AS subtotal
      FROM o LEFT JOIN s ON s.order_id = o.order_id),
u AS (SELECT t.*, CAST(round(subtotal * discount * 0.01, 2) AS DECIMAL(28,2)) AS discount_amount FROM t)
"""

ORDER_TOTALS_SQL = _TOTALS + """
SELECT order_id, subtotal, discount_amount,
       CAST(greatest(subtotal - discount_amount, 0) AS DECIMAL(12,2)) AS order_total
FROM u
"""

PRICE_MISMATCHES_SQL = _TOTALS + """,
v AS (SELECT order_id, price AS stored_price,
             CAST(greatest(subtotal - discount_amount, 0) AS DECIMAL(12,2)) AS percent_price,
             CAST(round(subtotal * (1 - discount), 2) AS DECIMAL(28,2)) AS fraction_price
      FROM u)
SELECT * FROM v WHERE stored_price <> percent_price AND stored_price <> fraction_price
"""

LAST_PAYMENT_DATES_SQL = """
SELECT o.order_id, m.last_payment_date
FROM (SELECT DISTINCT order_id FROM customer_orders) o
LEFT JOIN (SELECT order_id, max(payment_date) AS last_payment_date FROM payments
           WHERE status = 'Zrealizowana' GROUP BY order_id) m ON m.order_id = o.order_id
"""

CUSTOMER_BALANCES_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM customer_orders),
paid AS (SELECT order_id, sum(price) AS paid_amount FROM (SELECT DISTINCT * FROM payments)
         WHERE status <> 'Anulowana' GROUP BY order_id),
b AS (SELECT o.customer_id, count(*) AS orders_count, sum(o.price) AS ordered_total,
             sum(coalesce(paid.paid_amount, 0)) AS paid_amount,
             sum(o.price - coalesce(paid.paid_amount, 0)) AS outstanding_amount
      FROM o LEFT JOIN paid ON paid.order_id = o.order_id GROUP BY o.customer_id),
ca AS ({_CUSTOMERS_ALL})
SELECT ca.customer_id, ca.customer_type, ca.customer_name, coalesce(b.orders_count, 0) AS orders_count,
       coalesce(b.ordered_total, 0) AS ordered_total, coalesce(b.paid_amount, 0) AS paid_amount,
       coalesce(b.outstanding_amount, 0) AS outstanding_amount
FROM ca LEFT JOIN b ON b.customer_id = ca.customer_id
"""

LATE_COLLECTIONS_SQL = """
SELECT order_id, customer_id, planed_ready_date, collect_date,
       datediff('day', CAST(planed_ready_date AS DATE), CAST(collect_date AS DATE)) AS days_late, status
FROM (SELECT DISTINCT * FROM customer_orders)
WHERE collect_date IS NOT NULL AND collect_date > planed_ready_date
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM customer_orders WHERE customer_id IN (SELECT customer_id FROM customers)),
t AS (SELECT customer_id, sum(price) AS ordered_total, count(*) AS orders_count FROM o GROUP BY customer_id),
r AS (SELECT row_number() OVER (ORDER BY ordered_total DESC, customer_id) AS rank, * FROM t),
ca AS ({_CUSTOMERS_ALL})
SELECT r.rank, r.customer_id, ca.customer_name, r.orders_count, r.ordered_total
FROM r LEFT JOIN ca ON ca.customer_id = r.customer_id
WHERE r.rank <= 10 ORDER BY r.rank
"""

CASH_RECEIPTS_BY_PERIOD_SQL = """
SELECT year(payment_date) AS year, month(payment_date) AS month, status,
       count(*) AS payments_count, sum(price) AS amount
FROM (SELECT DISTINCT * FROM payments) GROUP BY ALL
"""

PAID_STATUS_MISMATCHES_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders),
s AS (SELECT order_id, sum(price) AS settled FROM (SELECT DISTINCT * FROM payments)
      WHERE status = 'Zrealizowana' GROUP BY order_id),
x AS (SELECT o.order_id, o.status, o.price, coalesce(s.settled, 0) AS settled_total
      FROM o LEFT JOIN s ON s.order_id = o.order_id)
SELECT *, CASE WHEN status = 'Opłacone' AND settled_total < price THEN 'paid_but_short'
               ELSE 'settled_not_marked' END AS problem
FROM x
WHERE (status = 'Opłacone' AND settled_total < price)
   OR (status IN ('Nowe', 'Realizowane') AND settled_total >= price AND price > 0)
"""


# Collection and payment discipline --------------------------------------------------------------

COLLECTION_COLUMNS = (
    "year int, month int, orders_due bigint, collected bigint, on_time bigint, late bigint, "
    "on_time_share double"
)


def collection_performance_by_period(t: Tables) -> DataFrame:
    """Per calendar month of the planned ready date: orders due, collected, collected on time
    (not after the planned ready date) and late, and the on-time share of collected orders."""
    o = t.orders_once()
    collected = F.col("collect_date").isNotNull()
    on_time = collected & (F.col("collect_date") <= F.col("planed_ready_date"))
    out = (o.groupBy(F.year("planed_ready_date").alias("year"),
                     F.month("planed_ready_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("orders_due"),
                F.count(F.when(collected, F.lit(1))).alias("collected"),
                F.count(F.when(on_time, F.lit(1))).alias("on_time"))
           .withColumn("late", F.col("collected") - F.col("on_time"))
           .withColumn("on_time_share", F.when(F.col("collected") > 0,
                                               F.col("on_time") / F.col("collected"))))
    return conform(out, COLLECTION_COLUMNS)


DISCIPLINE_COLUMNS = (
    "customer_id bigint, customer_name string, orders_count bigint, settled_orders bigint, "
    "avg_days_to_settle double, max_days_to_settle int"
)


def customer_payment_discipline(t: Tables) -> DataFrame:
    """Per known customer with orders: how many orders are fully settled (settled payments reach
    the price) and the calendar days from ordering to the last settled payment of those orders."""
    settled = (t.payments_once(F.col("status") == labels.PAYMENT_SETTLED)
               .groupBy("order_id").agg(F.sum("price").alias("_settled"),
                                        F.max("payment_date").alias("_last")))
    per_order = (t.orders_once().join(settled, "order_id", "left")
                 .withColumn("_done", F.col("_settled") >= F.col("price"))
                 .withColumn("_days", F.when(F.col("_done"), day_boundaries(
                     F.col("order_date"), F.col("_last")))))
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count(F.when(F.col("_done"), F.lit(1))).alias("settled_orders"),
        F.avg("_days").alias("avg_days_to_settle"), F.max("_days").alias("max_days_to_settle"))
    names = customers_all(t).select("customer_id", "customer_name")
    return conform(per_customer.join(names, "customer_id", "inner"), DISCIPLINE_COLUMNS)


COLLECTION_PERFORMANCE_BY_PERIOD_SQL = """
SELECT year(planed_ready_date) AS year, month(planed_ready_date) AS month, count(*) AS orders_due,
       count(collect_date) AS collected,
       count(*) FILTER (WHERE collect_date <= planed_ready_date) AS on_time,
       count(collect_date) - count(*) FILTER (WHERE collect_date <= planed_ready_date) AS late,
       CASE WHEN count(collect_date) > 0
            THEN (count(*) FILTER (WHERE collect_date <= planed_ready_date)) / count(collect_date) END AS on_time_share
FROM (SELECT DISTINCT * FROM customer_orders) GROUP BY ALL
"""

CUSTOMER_PAYMENT_DISCIPLINE_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM customer_orders),
s AS (SELECT order_id, sum(price) AS settled, max(payment_date) AS last FROM (SELECT DISTINCT * FROM payments)
      WHERE status = 'Zrealizowana' GROUP BY 1),
x AS (SELECT o.customer_id, s.settled >= o.price AS done,
             CASE WHEN s.settled >= o.price
                  THEN datediff('day', CAST(o.order_date AS DATE), CAST(s.last AS DATE)) END AS days
      FROM o LEFT JOIN s ON s.order_id = o.order_id),
ca AS ({_CUSTOMERS_ALL})
SELECT x.customer_id, ca.customer_name, count(*) AS orders_count,
       count(*) FILTER (WHERE done) AS settled_orders, avg(days) AS avg_days_to_settle,
       max(days) AS max_days_to_settle
FROM x JOIN ca ON ca.customer_id = x.customer_id GROUP BY x.customer_id, ca.customer_name
"""
