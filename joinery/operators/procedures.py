"""Bulk versions of the order-system procedures.

Each call in the request log becomes a row; a whole batch of calls is applied at once, with the
same outcome as applying them one by one in request_id order.  Every operator returns an
:class:`Outcome`: the per-call report, the new versions of the tables it changes, and the
rejected calls with their reasons.

Two rule sets exist and are never mixed:

* ``backorder`` (the default): line prices come from the product, stock is taken when a line is
  added and the shortfall is put into production, a discount of 0.15 means 0.15 %, any payment
  marks an order paid.
* ``strict``: the caller prices lines, lines above stock are refused, the discount is a fraction,
  an order is paid once its settled payments reach its price.

Order in the batch matters in three places, each handled without a per-row loop on the driver:

* key claims (a new id goes to the first valid call that asks for it): an aggregate of the first
  request_id per key, joined back;
* running stock and payment totals: a skew-safe running sum
  (:func:`joinery.functions.frames.running_total`);
* all-or-nothing stock withdrawals: an ordered log per product (:mod:`joinery.operators.stock`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinery import labels, schema
from joinery.functions.frames import conform, cut, running_total
from joinery.functions.money import round_cents
from joinery.operators.orders import priced_orders
from joinery.operators import stock
from joinery.operators.production import production_days_for
from joinery.operators.requests import calls, first_reason
from joinery.sources.tables import Tables

BACKORDER = "backorder"
STRICT = "strict"


@dataclass
class Outcome:
    """What a bulk operation produced."""

    report: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rejected: DataFrame | None = None


def _rejected(df: DataFrame) -> DataFrame:
    keep = ["request_id", "kind", "reason"] + (["error_code"] if "error_code" in df.columns else [])
    return df.filter(~F.col("accepted")).select(*keep)


def _flag(df: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct non-NULL keys of df with a TRUE flag column, for a left join."""
    return df.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(True))


def _claims(df: DataFrame, key: str, stored_keys: DataFrame, eligible: Column) -> DataFrame:
    """Add ``_dup``: the key already exists, or an earlier eligible call claimed it.

    The first eligible call per key is found by aggregation and joined back, so a key asked for
    by many calls is split by adaptive skew handling rather than sorted inside one window.
    """
    first = (df.filter(eligible & F.col(key).isNotNull()).groupBy(key)
             .agg(F.min("request_id").alias("_first")))
    out = df.join(_flag(stored_keys, key, "_stored"), key, "left").join(first, key, "left")
    dup = F.col(key).isNotNull() & (
        F.col("_stored").isNotNull() | (F.col("_first") != F.col("request_id")))
    return out.withColumn("_dup", dup).drop("_stored", "_first")


def _append(table: DataFrame, rows: DataFrame) -> DataFrame:
    return table.unionByName(conform(rows, ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in table.schema.fields)))


def _update(table: DataFrame, key: str, changes: DataFrame) -> DataFrame:
    """Replace some columns of the rows whose key appears in changes (one row per key)."""
    cols = [c for c in changes.columns if c != key]
    renamed = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in cols],
                             F.lit(True).alias("_hit"))
    joined = table.join(renamed, key, "left")
    return joined.select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols
        else F.col(c) for c in table.columns])


# Orders -----------------------------------------------------------------------------------------

CREATE_COLUMNS = (
    "request_id bigint, returned_id bigint, accepted boolean, reason string, customer_id bigint, "
    "order_date timestamp_ntz, planed_ready_date timestamp_ntz, discount decimal(3,2), "
    "status string, price decimal(12,2)"
)


def _create_rows(t: Tables, rules: str) -> DataFrame:
    return t.memo(("create_rows", rules), lambda: cut(_validate_creations(t, rules)))


def _validate_creations(t: Tables, rules: str) -> DataFrame:
    req = calls(t, "create_order")
    customers = _flag(t["customers"], "customer_id", "_cust")
    r = req.join(customers, "customer_id", "left")
    missing = (F.col("order_id").isNull() | F.col("customer_id").isNull()
               | F.col("event_date").isNull() | F.col("ready_date").isNull())
    early = first_reason((missing, "missing_parameter"), (F.col("_cust").isNull(), "unknown_customer"))
    r = r.withColumn("reason", early)
    r = _claims(r, "order_id", t["customer_orders"], F.col("reason").isNull())
    r = r.withColumn("reason", F.coalesce(F.col("reason"),
                                          F.when(F.col("_dup"), F.lit("duplicate_key"))))
    ok = F.col("reason").isNull()
    status = (F.lit(labels.ORDER_NEW) if rules == STRICT
              else F.coalesce(F.col("status"), F.lit(labels.ORDER_NEW)))
    return r.select(
        "request_id", "kind", "reason", ok.alias("accepted"), "order_id",
        F.when(ok, F.col("order_id")).otherwise(F.lit(-1)).alias("returned_id"),
        F.when(ok, F.col("customer_id")).alias("customer_id"),
        F.when(ok, F.col("event_date")).alias("order_date"),
        F.when(ok, F.col("ready_date")).alias("planed_ready_date"),
        F.when(ok, F.coalesce(F.col("discount"), F.lit(0))).alias("discount"),
        F.when(ok, status).alias("status"),
        F.when(ok, F.lit(0)).alias("price"))


def create_orders(t: Tables, rules: str = BACKORDER) -> Outcome:
    """Validate order-creation calls and append the new order headers (price 0, no collect date).

    Under ``strict`` rules every new order starts as new, whatever the call asks.
    """
    rows = _create_rows(t, rules)
    new = rows.filter(F.col("accepted")).withColumn("collect_date", F.lit(None))
    return Outcome(
        report=conform(rows, CREATE_COLUMNS),
        tables={"customer_orders": _append(t["customer_orders"], new)},
        rejected=_rejected(rows))


def created_orders(t: Tables, rules: str = BACKORDER) -> DataFrame:
    """Orders created by accepted calls: id, the creating request_id, status, discount, price."""
    return (_create_rows(t, rules).filter(F.col("accepted"))
            .select("order_id", F.col("request_id").alias("_created_by"), "status", "discount",
                    "price", "customer_id", "order_date", "planed_ready_date"))


def known_orders(t: Tables, rules: str = BACKORDER) -> DataFrame:
    """Every order a call may refer to: stored ones (always) and created ones (after creation)."""
    stored = t.orders_once().select(
        "order_id", F.lit(None).cast("long").alias("_created_by"), "status", "discount", "price")
    created = created_orders(t, rules).select(
        "order_id", "_created_by", "status", "discount", "price")
    return stored.unionByName(created)


def _order_known(df: DataFrame) -> Column:
    return F.col("_known") & (F.col("_created_by").isNull()
                              | (F.col("_created_by") < F.col("request_id")))


def _join_orders(req: DataFrame, t: Tables, rules: str, prefix: str = "_o_") -> DataFrame:
    orders = known_orders(t, rules)
    orders = orders.select("order_id", "_created_by", F.lit(True).alias("_known"),
                           *[F.col(c).alias(prefix + c) for c in ("status", "discount", "price")])
    return req.join(orders, "order_id", "left").withColumn(
        "_known", F.coalesce(F.col("_known"), F.lit(False)))


def _orders_after_creation(t: Tables, rules: str) -> DataFrame:
    return t.memo(("orders_after_creation", rules),
                  lambda: create_orders(t, rules).tables["customer_orders"])


LINE_COLUMNS = (
    "request_id bigint, accepted boolean, reason string, error_code int, "
    "unit_price decimal(10,2), stock_before bigint, allocated bigint, shortfall bigint"
)


def _line_rows(t: Tables, rules: str) -> DataFrame:
    """Order-line calls with their validation outcome (shared by both rule sets)."""
    return t.memo(("line_rows", rules), lambda: cut(_validate_lines(t, rules)))


def _checked_lines(t: Tables, rules: str) -> DataFrame:
    """Order-line calls with the first failing check that needs neither stock nor other lines."""
    products = t["products"].select("product_id", F.lit(True).alias("_prod"),
                                    F.col("unit_price").alias("_product_price"), "units_in_stock")
    r = _join_orders(calls(t, "add_order_line"), t, rules).join(products, "product_id", "left")
    bad_qty = F.col("quantity").isNull() | (F.col("quantity") < 0)
    checks = [(F.col("product_id").isNull() | F.col("_prod").isNull(), "unknown_product"),
              (~_order_known(r), "unknown_order"),
              (bad_qty, "bad_quantity")]
    missing = F.col("order_detail_id").isNull()
    if rules == STRICT:
        missing = missing | F.col("unit_price").isNull()
    return r.withColumn("reason", first_reason(*checks, (missing, "missing_parameter")))


def _validate_lines(t: Tables, rules: str) -> DataFrame:
    r = _checked_lines(t, rules)
    if rules == STRICT:
        short = F.when(F.col("units_in_stock") < F.col("quantity"), F.lit("insufficient_stock"))
        r = r.withColumn("reason", F.coalesce("reason", short))
    return _first_claims(t, cut(r))


def _first_claims(t: Tables, r: DataFrame) -> DataFrame:
    """Give each line id to the first valid call that asks for it."""
    r = _claims(r, "order_detail_id", t["order_details"], F.col("reason").isNull())
    r = r.withColumn("reason", F.coalesce(F.col("reason"),
                                          F.when(F.col("_dup"), F.lit("duplicate_key"))))
    return r.withColumn("accepted", F.col("reason").isNull())


def _new_lines(rows: DataFrame, rules: str) -> DataFrame:
    price = F.col("_product_price") if rules == BACKORDER else F.col("unit_price")
    status = (F.coalesce(F.col("status"), F.lit(labels.LINE_WAITING)) if rules == BACKORDER
              else F.lit(labels.LINE_WAITING))
    return rows.filter(F.col("accepted")).select(
        "order_detail_id", "order_id", "product_id", "quantity", price.alias("unit_price"),
        status.alias("status"))


def allocate_stock(accepted: DataFrame) -> DataFrame:
    """Stock each accepted line sees and takes, in request_id order per product.

    With opening stock s0 and ``prior`` the quantity of earlier accepted lines of the product:
    stock_before = s0 if s0 ≤ 0 else max(s0 − prior, 0); allocated = min(q, max(stock_before, 0));
    shortfall = max(q − stock_before, 0) (more than q when stock is negative).
    """
    out = running_total(accepted, "product_id", "request_id", "quantity", "_prior")
    s0 = F.col("units_in_stock")
    before = F.when(s0 <= 0, s0).otherwise(F.greatest(s0 - F.col("_prior"), F.lit(0)))
    out = out.withColumn("stock_before", before)
    out = out.withColumn("allocated", F.least(F.col("quantity"),
                                              F.greatest(F.col("stock_before"), F.lit(0))))
    return out.withColumn("shortfall", F.greatest(F.col("quantity") - F.col("stock_before"),
                                                  F.lit(0)))


def _all_lines(t: Tables, new_lines: DataFrame) -> DataFrame:
    stored = t.lines_once().select("order_detail_id", "order_id", "product_id", "quantity",
                                   "unit_price", "status")
    return stored.unionByName(new_lines)


def _max_key(df: DataFrame, key: str) -> int:
    return df.agg(F.max(key)).first()[0] or 0


def add_order_lines(t: Tables) -> Outcome:
    """Order lines under backorder rules: product price, stock taken in call order, shortfall
    production orders, and the touched orders repriced (discount read as a percent)."""
    rows = _line_rows(t, BACKORDER)
    accepted = cut(allocate_stock(rows.filter(F.col("accepted"))))
    alloc = accepted.select("request_id", "stock_before", "allocated", "shortfall")
    report = (rows.join(alloc, "request_id", "left")
              .withColumn("error_code", F.when(F.col("reason") == "unknown_product", F.lit(50001)))
              .withColumn("unit_price", F.when(F.col("accepted"), F.col("_product_price"))))
    new_lines = _new_lines(rows, BACKORDER)
    base_key = _max_key(t["production_orders"], "production_order_id")
    shortfalls = accepted.filter(F.col("shortfall") > 0).select(
        (F.lit(base_key) + F.col("request_id")).alias("production_order_id"),
        "order_detail_id", F.col("issued_at").alias("order_date"), "product_id",
        F.col("shortfall").alias("quantity"), F.lit(labels.PRODUCTION_PLANNED).alias("status"))
    taken = accepted.groupBy("product_id").agg(F.sum("allocated").alias("_taken"))
    products = (t["products"].join(taken, "product_id", "left")
                .withColumn("units_in_stock",
                            F.col("units_in_stock") - F.coalesce(F.col("_taken"), F.lit(0)))
                .drop("_taken"))
    orders = reprice(t.replace(customer_orders=_orders_after_creation(t, BACKORDER)), new_lines)
    return Outcome(
        report=conform(report, LINE_COLUMNS),
        tables={"order_details": _append(t["order_details"], new_lines),
                "production_orders": _append(t["production_orders"], shortfalls),
                "products": products, "customer_orders": orders},
        rejected=_rejected(report))


def repriced_orders(t: Tables, new_lines: DataFrame) -> DataFrame:
    """order_id, old and new price of every order receiving new lines (percent discount)."""
    touched = new_lines.select("order_id")
    stored = t.lines_once("order_id").join(touched, "order_id", "left_semi")
    # An order without any of these lines got no new one, so its price stays.
    return priced_orders(t.orders_once(), stored.unionByName(new_lines), "inner").select(
        "order_id", F.col("price").alias("old_price"), F.col("order_total").alias("new_price"))


def reprice(t: Tables, new_lines: DataFrame) -> DataFrame:
    """customer_orders with the price of touched orders recomputed by the percent rule."""
    prices = repriced_orders(t, new_lines).select("order_id", F.col("new_price").alias("price"))
    return _update(t["customer_orders"], "order_id", prices)


STRICT_LINE_COLUMNS = (
    "request_id bigint, order_id bigint, accepted boolean, reason string, "
    "order_price_after decimal(12,2)"
)


def fraction_prices(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """order_id and price = Σ q × price × (1 − discount), rounded once, no floor."""
    value = F.col("quantity") * F.col("unit_price") * (F.lit(1) - F.col("discount"))
    return (lines.join(orders.select("order_id", "discount"), "order_id", "inner")
            .groupBy("order_id").agg(round_cents(F.sum(value), 12).alias("price")))


def add_order_lines_strict(t: Tables) -> Outcome:
    """Order lines under strict rules: caller's price, lines above stored stock refused, stock
    untouched, touched orders repriced with the discount as a fraction."""
    rows = _line_rows(t, STRICT)
    new_lines = _new_lines(rows, STRICT)
    touched = new_lines.select("order_id").distinct()
    orders = _orders_after_creation(t, STRICT)
    touched_orders = orders.dropDuplicates(["order_id"]).join(touched, "order_id", "left_semi")
    lines = _all_lines(t, new_lines).join(touched, "order_id", "left_semi")
    prices = fraction_prices(touched_orders, lines)
    report = rows.join(prices.withColumnRenamed("price", "_after"), "order_id", "left").withColumn(
        "order_price_after", F.when(F.col("accepted"), F.col("_after")))
    return Outcome(
        report=conform(report, STRICT_LINE_COLUMNS),
        tables={"order_details": _append(t["order_details"], new_lines),
                "customer_orders": _update(orders, "order_id", prices)},
        rejected=_rejected(report))


STATUS_COLUMNS = (
    "request_id bigint, order_id bigint, accepted boolean, reason string, old_status string, "
    "new_status string"
)


def _status_rows(t: Tables, rules: str) -> DataFrame:
    r = _join_orders(calls(t, "update_order_status"), t, rules)
    reason = first_reason(
        (F.col("order_id").isNull() | F.col("status").isNull(), "missing_parameter"),
        (~_order_known(r), "unknown_order"))
    return cut(r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()))


def update_order_statuses(t: Tables, rules: str = BACKORDER) -> Outcome:
    """Status calls in order with no transition rules; every call reports old and new status."""
    r = _status_rows(t, rules)
    accepted = r.filter(F.col("accepted"))
    touched = accepted.select("order_id").distinct()
    seeds = (known_orders(t, rules).join(touched, "order_id", "left_semi")
             .select("order_id", F.coalesce(F.col("_created_by"), F.lit(-1)).alias("request_id"),
                     "status", F.lit(True).alias("_seed")))
    events = seeds.unionByName(accepted.select("order_id", "request_id", "status",
                                               F.lit(False).alias("_seed")))
    order = Window.partitionBy("order_id").orderBy("request_id")
    changes = (events.withColumn("old_status", F.lag("status").over(order))
               .filter(~F.col("_seed"))
               .select("request_id", "old_status", F.col("status").alias("new_status")))
    report = cut(r.join(changes, "request_id", "left"))
    last = accepted.groupBy("order_id").agg(F.max_by("status", "request_id").alias("status"))
    orders = _update(_orders_after_creation(t, rules), "order_id", last)
    return Outcome(report=conform(report, STATUS_COLUMNS),
                   tables={"customer_orders": orders}, rejected=_rejected(report))


STRICT_STATUS_COLUMNS = STATUS_COLUMNS + ", units_deducted bigint"


def update_order_statuses_strict(t: Tables) -> Outcome:
    """Status calls that also take an order's stored lines from stock when they complete it.

    Stock may go negative.  An order that is completed again is deducted again.
    """
    outcome = update_order_statuses(t, STRICT)
    completed = outcome.report.filter(
        F.col("accepted") & (F.col("new_status") == labels.ORDER_COMPLETED)
        & ~F.col("old_status").eqNullSafe(labels.ORDER_COMPLETED))
    times = completed.groupBy("order_id").agg(F.count("*").alias("_times"))
    lines = (t.lines_once("order_id").join(times, "order_id")
             .join(_flag(t["products"], "product_id", "_prod"), "product_id", "left_semi"))
    lines = cut(lines.select("order_id", "product_id", "quantity", "_times"))
    units = lines.groupBy("order_id").agg(F.sum("quantity").alias("_units"))
    taken = lines.groupBy("product_id").agg(F.sum(F.col("quantity") * F.col("_times")).alias("_taken"))
    per_call = completed.select("request_id", "order_id").join(units, "order_id").select(
        "request_id", "_units")
    report = outcome.report.join(per_call, "request_id", "left").withColumn(
        "units_deducted", F.when(F.col("accepted"), F.coalesce("_units", F.lit(0))))
    products = (t["products"].join(taken, "product_id", "left")
                .withColumn("units_in_stock",
                            F.col("units_in_stock") - F.coalesce(F.col("_taken"), F.lit(0)))
                .drop("_taken"))
    return Outcome(report=conform(report, STRICT_STATUS_COLUMNS),
                   tables={**outcome.tables, "products": products}, rejected=outcome.rejected)


# Payments ---------------------------------------------------------------------------------------

PAYMENT_COLUMNS = (
    "request_id bigint, payment_id bigint, order_id bigint, accepted boolean, reason string, "
    "error_code int, payment_status string, order_status_after string"
)


def _payment_rows(t: Tables, rules: str) -> DataFrame:
    r = _join_orders(calls(t, "register_payment"), t, rules)
    checks = [(~_order_known(r), "unknown_order")]
    if rules == BACKORDER:
        checks.append((F.col("amount").isNull() | F.col("event_date").isNull(),
                       "missing_parameter"))
    else:
        checks.append((F.col("amount").isNull(), "missing_parameter"))
    checks.append((F.col("amount") < 0, "bad_amount"))
    r = cut(r.withColumn("reason", first_reason(*checks)))
    r = _claims(r, "payment_id", t["payments"], F.col("reason").isNull())
    r = r.withColumn("reason", F.coalesce(F.col("reason"),
                                          F.when(F.col("_dup"), F.lit("duplicate_key"))))
    return cut(r.withColumn("accepted", F.col("reason").isNull()))


def register_payments(t: Tables) -> Outcome:
    """Payments under backorder rules: any accepted payment marks its order paid."""
    r = _payment_rows(t, BACKORDER)
    ok = F.col("accepted")
    report = r.select(
        "request_id", "kind", "payment_id", "order_id", "accepted", "reason",
        F.when(F.col("reason") == "unknown_order", F.lit(50002)).alias("error_code"),
        F.when(ok, F.coalesce(F.col("status"), F.lit(labels.PAYMENT_SETTLED))).alias(
            "payment_status"),
        F.when(ok, F.lit(labels.ORDER_PAID)).alias("order_status_after"),
        "amount", "event_date")
    accepted = report.filter(ok)
    new = accepted.select("payment_id", "order_id", F.col("amount").alias("price"),
                          F.col("event_date").alias("payment_date"),
                          F.col("payment_status").alias("status"))
    paid = accepted.select("order_id").distinct().withColumn("status", F.lit(labels.ORDER_PAID))
    orders = _update(_orders_after_creation(t, BACKORDER), "order_id", paid)
    return Outcome(report=conform(report, PAYMENT_COLUMNS),
                   tables={"payments": _append(t["payments"], new), "customer_orders": orders},
                   rejected=_rejected(report))


STRICT_PAYMENT_COLUMNS = (
    "request_id bigint, order_id bigint, accepted boolean, reason string, "
    "payment_date timestamp_ntz, settled_total decimal(20,2), order_status_after string"
)


def settled_before(t: Tables) -> DataFrame:
    return (t.payments_once(F.col("status") == labels.PAYMENT_SETTLED)
            .groupBy("order_id").agg(F.sum("price").alias("_stored_settled")))


def register_payments_strict(t: Tables) -> Outcome:
    """Payments under strict rules: settled, dated now by default, order paid once the settled
    total (stored plus accepted so far) reaches its price."""
    r = _payment_rows(t, STRICT)
    accepted = r.filter(F.col("accepted"))
    accepted = running_total(accepted, "order_id", "request_id", "amount", "_so_far",
                             inclusive=True)
    accepted = accepted.join(settled_before(t), "order_id", "left")
    settled = (F.coalesce(F.col("_stored_settled"), F.lit(0)) + F.col("_so_far")).cast(
        "decimal(20,2)")
    accepted = accepted.select(
        "request_id", settled.alias("settled_total"),
        F.when(settled >= F.col("_o_price"), F.lit(labels.ORDER_PAID))
        .otherwise(F.col("_o_status")).alias("order_status_after"))
    report = cut(r.join(accepted, "request_id", "left").withColumn(
        "payment_date", F.when(F.col("accepted"),
                               F.coalesce(F.col("event_date"), F.col("issued_at")))))
    ok = report.filter(F.col("accepted"))
    new = ok.select("payment_id", "order_id", F.col("amount").alias("price"), "payment_date",
                    F.lit(labels.PAYMENT_SETTLED).alias("status"))
    final = (ok.filter(F.col("order_status_after") == labels.ORDER_PAID)
             .select("order_id").distinct().withColumn("status", F.lit(labels.ORDER_PAID)))
    orders = _update(_orders_after_creation(t, STRICT), "order_id", final)
    return Outcome(report=conform(report, STRICT_PAYMENT_COLUMNS),
                   tables={"payments": _append(t["payments"], new), "customer_orders": orders},
                   rejected=_rejected(report))


# Production orders ------------------------------------------------------------------------------

PRODUCTION_COLUMNS = (
    "request_id bigint, production_order_id bigint, accepted boolean, reason string, "
    "production_days int"
)


def _production_rows(t: Tables, rules: str, added_lines: DataFrame | None = None) -> DataFrame:
    """Production-order calls with their validation outcome.

    ``added_lines`` (order_detail_id, request_id) can be named by calls later than their own.
    """
    products = _flag(t["products"], "product_id", "_prod")
    lines = _flag(t["order_details"], "order_detail_id", "_line").withColumn("_since", F.lit(-1))
    if added_lines is not None:
        lines = lines.unionByName(added_lines.select(
            "order_detail_id", F.lit(True).alias("_line"), F.col("request_id").alias("_since")))
    r = (calls(t, "create_production_order").join(products, "product_id", "left")
         .join(lines, "order_detail_id", "left"))
    checks = []
    if rules == STRICT:
        checks.append((F.col("order_detail_id").isNull(), "missing_parameter"))
    checks += [(F.col("product_id").isNull() | F.col("_prod").isNull(), "unknown_product"),
               (F.col("order_detail_id").isNotNull()
                & (F.col("_line").isNull() | (F.col("_since") >= F.col("request_id"))), "unknown_line"),
               (F.col("quantity").isNull() | (F.col("quantity") < 0), "bad_quantity")]
    r = cut(r.withColumn("reason", first_reason(*checks)))
    r = _claims(r, "production_order_id", t["production_orders"], F.col("reason").isNull())
    r = r.withColumn("reason", F.coalesce(F.col("reason"),
                                          F.when(F.col("_dup"), F.lit("duplicate_key"))))
    return cut(r.withColumn("accepted", F.col("reason").isNull()))


def _new_production_orders(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("accepted")).select(
        "production_order_id", "order_detail_id", F.col("issued_at").alias("order_date"),
        "product_id", "quantity", F.lit(labels.PRODUCTION_PLANNED).alias("status"))


def create_production_orders(t: Tables) -> Outcome:
    """Planned production orders dated at the call, with the days they need; lines unchanged."""
    rows = _production_rows(t, BACKORDER)
    with_days = production_days_for(rows, t["products"]).withColumn(
        "production_days", F.when(F.col("accepted"), F.col("production_days")))
    return Outcome(
        report=conform(with_days, PRODUCTION_COLUMNS),
        tables={"production_orders": _append(t["production_orders"],
                                             _new_production_orders(rows))},
        rejected=_rejected(rows))


STRICT_PRODUCTION_COLUMNS = (
    "request_id bigint, production_order_id bigint, order_detail_id bigint, accepted boolean, "
    "reason string, line_status_after string"
)


def create_production_orders_strict(t: Tables) -> Outcome:
    """Production orders that each serve a line; the line moves to in production."""
    rows = _production_rows(t, STRICT).withColumn(
        "line_status_after", F.when(F.col("accepted"), F.lit(labels.LINE_IN_PRODUCTION)))
    moved = (rows.filter(F.col("accepted")).select("order_detail_id").distinct()
             .withColumn("status", F.lit(labels.LINE_IN_PRODUCTION)))
    return Outcome(
        report=conform(rows, STRICT_PRODUCTION_COLUMNS),
        tables={"production_orders": _append(t["production_orders"],
                                             _new_production_orders(rows)),
                "order_details": _update(t["order_details"], "order_detail_id", moved)},
        rejected=_rejected(rows))


CLOSE_COLUMNS = (
    "request_id bigint, production_order_id bigint, product_id bigint, accepted boolean, "
    "reason string, stock_after bigint"
)


def close_production_orders(t: Tables) -> Outcome:
    """Credit produced quantities to stock and complete the production orders, even when short.

    Closing the same order again credits again.
    """
    po = t["production_orders"].dropDuplicates(["production_order_id"]).select(
        "production_order_id", F.col("product_id").alias("_po_product"), F.lit(True).alias("_po"))
    stock = t["products"].select(F.col("product_id").alias("_po_product"), "units_in_stock")
    r = (calls(t, "close_production_order").drop("product_id")
         .join(po, "production_order_id", "left").join(stock, "_po_product", "left")
         .withColumn("product_id", F.col("_po_product")))
    r = r.withColumn("reason", first_reason(
        (F.col("production_order_id").isNull() | F.col("_po").isNull(), "unknown_production_order"),
        (F.col("quantity").isNull() | (F.col("quantity") < 0), "bad_quantity")))
    r = cut(r.withColumn("accepted", F.col("reason").isNull()))
    credited = running_total(r.filter(F.col("accepted")), "product_id", "request_id", "quantity",
                             "_credit", inclusive=True)
    credited = credited.select("request_id",
                               (F.col("units_in_stock") + F.col("_credit")).alias("stock_after"))
    report = cut(r.join(credited, "request_id", "left"))
    ok = report.filter(F.col("accepted"))
    added = ok.groupBy("product_id").agg(F.sum("quantity").alias("_added"))
    products = (t["products"].join(added, "product_id", "left")
                .withColumn("units_in_stock",
                            F.col("units_in_stock") + F.coalesce(F.col("_added"), F.lit(0)))
                .drop("_added"))
    closed = (ok.select("production_order_id").distinct()
              .withColumn("status", F.lit(labels.PRODUCTION_COMPLETED)))
    return Outcome(
        report=conform(report, CLOSE_COLUMNS),
        tables={"products": products,
                "production_orders": _update(t["production_orders"], "production_order_id",
                                             closed)},
        rejected=_rejected(report))


# Stock ------------------------------------------------------------------------------------------

INCREASE_COLUMNS = (
    "product_id bigint, old_stock bigint, added_quantity bigint, new_stock bigint, "
    "rejected_count bigint"
)


def increase_stock(t: Tables) -> Outcome:
    """Stock receipts per product; unknown products (50005) and bad quantities are refused.

    Calls without a product are refused too, and have no row in the report per product.
    """
    stock = t["products"].select("product_id", "units_in_stock", F.lit(True).alias("_prod"))
    r = calls(t, "increase_stock").join(stock, "product_id", "left")
    r = r.withColumn("reason", first_reason(
        (F.col("product_id").isNull(), "missing_parameter"),
        (F.col("_prod").isNull(), "unknown_product"),
        (F.col("quantity").isNull() | (F.col("quantity") < 0), "bad_quantity")))
    r = r.withColumn("accepted", F.col("reason").isNull()).withColumn(
        "error_code", F.when(F.col("reason") == "unknown_product", F.lit(50005)))
    per_product = r.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.first("units_in_stock").alias("old_stock"),
        F.sum(F.when(F.col("accepted"), F.col("quantity")).otherwise(F.lit(0))).alias(
            "added_quantity"),
        F.sum(F.when(F.col("accepted"), F.lit(0)).otherwise(F.lit(1))).alias("rejected_count"))
    per_product = per_product.withColumn("new_stock", F.col("old_stock") + F.col("added_quantity"))
    products = _update(t["products"], "product_id", per_product.filter(
        F.col("old_stock").isNotNull()).select("product_id",
                                               F.col("new_stock").alias("units_in_stock")))
    return Outcome(report=conform(per_product, INCREASE_COLUMNS),
                   tables={"products": products}, rejected=_rejected(r))


DECREASE_COLUMNS = (
    "request_id bigint, product_id bigint, quantity bigint, accepted boolean, reason string, "
    "error_code int, stock_before bigint, stock_after bigint"
)


def decrease_stock(t: Tables) -> Outcome:
    """Withdrawals applied all-or-nothing per product in request_id order.

    A withdrawal larger than the remaining stock is refused (50004) and takes nothing.
    """
    r = calls(t, "decrease_stock").join(_flag(t["products"], "product_id", "_prod"), "product_id", "left")
    r = cut(r.withColumn("reason", first_reason(
        (F.col("_prod").isNull(), "unknown_product"),
        (F.col("quantity").isNull() | (F.col("quantity") < 0), "bad_quantity"))))
    log = r.where("reason IS NULL").select(
        "product_id", "request_id", F.lit(0).cast("long").alias("output_id"), "quantity",
        F.lit(stock.WITHDRAW).alias("event"))
    results = stock.run_stock_log(log, t["products"]).drop("product_id", "output_id")
    report = r.join(results, "request_id", "left").withColumn("reason", F.coalesce(
        F.col("reason"), F.when(~F.col("granted"), F.lit("insufficient_stock"))))
    report = cut(report.withColumn("accepted", F.col("reason").isNull())
                 .withColumn("error_code",
                             F.when(F.col("reason") == "unknown_product", F.lit(50003))
                             .when(F.col("reason") == "insufficient_stock", F.lit(50004))))
    taken = (report.filter(F.col("accepted")).groupBy("product_id")
             .agg(F.sum("quantity").alias("_taken")))
    products = (t["products"].join(taken, "product_id", "left")
                .withColumn("units_in_stock",
                            F.col("units_in_stock") - F.coalesce(F.col("_taken"), F.lit(0)))
                .drop("_taken"))
    return Outcome(report=conform(report, DECREASE_COLUMNS), tables={"products": products},
                   rejected=_rejected(report))


# Deletes ----------------------------------------------------------------------------------------

DELETE_COLUMNS = "order_id bigint, deleted boolean, reason string, lines_deleted bigint"


def cascade_plan(t: Tables, table: str,
                 roots: DataFrame) -> tuple[dict[str, DataFrame], DataFrame, dict[str, set]]:
    """Walk the references from ``roots`` (a frame of ``table``'s key) breadth first.

    Returns, per table, the rows that would be deleted tagged with their root (``_root``) and
    the column that reached them (``_via``); the blockers; and per table the reaching columns.
    The blockers are
    (``_root``, ``reason``, ``_rank``) for every child that refuses the delete,
    nearer children ranking first.  Rows are carried with their root through the joins, so each
    root's outcome is decided independently and no pairs are formed between roots.
    """
    (key,) = schema.PRIMARY_KEYS[table]
    doomed = {table: t[table].join(roots.select(key).distinct(), key, "left_semi")
              .withColumn("_root", F.col(key)).withColumn("_via", F.lit(key))}
    frontier, blockers, rank, vias = [table], [], 0, {table: {key}}
    while frontier:
        parent = frontier.pop(0)
        rows = doomed[parent]
        for child, column, parent_table, parent_column in schema.FOREIGN_KEYS:
            if parent_table != parent:
                continue
            parents = rows.select(F.col(parent_column).alias(column), "_root").distinct()
            hits = t[child].join(parents, column, "inner").withColumn("_via", F.lit(column))
            if (child, column) in schema.CASCADING:
                doomed[child] = (doomed[child].unionByName(hits) if child in doomed else hits)
                vias.setdefault(child, set()).add(column)
                if child not in frontier:
                    frontier.append(child)
            else:
                rank += 1
                blockers.append(hits.select("_root").distinct().select(
                    "_root", F.lit(f"held_by_{schema.HOLDER_NAMES[child]}").alias("reason"),
                    F.lit(rank).alias("_rank")))
    blocked = (blockers[0] if blockers else
               t.spark.createDataFrame([], "_root bigint, reason string, _rank int"))
    for frame in blockers[1:]:
        blocked = blocked.unionByName(frame)
    return doomed, blocked, vias


def reprice_after_loss(orders: DataFrame, lines: DataFrame, lost: DataFrame) -> DataFrame:
    """``orders`` with new prices, from the lines that remain, for those that lost lines (order_id)."""
    lost = lost.select("order_id").distinct()
    touched = orders.join(lost, "order_id", "left_semi").dropDuplicates(["order_id"])
    left = lines.join(lost, "order_id", "left_semi").dropDuplicates()
    return _update(orders, "order_id", priced_orders(touched, left).select(
        "order_id", F.col("order_total").alias("price")))


def cascade_delete_rows(t: Tables, table: str, roots: DataFrame) -> Outcome:
    """Delete rows of ``table`` (``roots``: a frame of its key) with their cascading children.

    A root is refused when it, or any row it would cascade to, still has a child under a
    blocking reference; the nearest blocker names the reason.  Refused roots delete nothing.
    The report has one row per root: ``root``, ``deleted``, ``reason`` and the number of
    distinct rows deleted per cascaded table.  Remaining orders that lose lines are repriced.
    """
    (key,) = schema.PRIMARY_KEYS[table]
    doomed, blocked, vias = cascade_plan(t, table, roots)
    reasons = blocked.groupBy("_root").agg(F.min_by("reason", "_rank").alias("reason"))
    # Decided once: the report and every table start from the written decisions, not from the searches behind them.
    judged = cut(roots.select(F.col(key).alias("_root")).distinct().join(reasons, "_root", "left")
                 .withColumn("deleted", F.col("reason").isNull()))
    report, gone = judged, judged.filter(F.col("deleted")).select("_root")
    tables = {}
    for name, rows in doomed.items():
        rows = rows.join(gone, "_root", "left_semi")
        counts = (rows.drop("_via").dropDuplicates().groupBy("_root")
                  .agg(F.count(F.lit(1)).alias(f"{name}_deleted")))
        report = report.join(counts, "_root", "left").fillna(0, subset=[f"{name}_deleted"])
        remaining = t[name]
        for via in sorted(vias[name]):
            remaining = remaining.join(
                rows.filter(F.col("_via") == via).select(via).distinct(), via, "left_anti")
        tables[name] = remaining
        if name == "order_details" and "customer_orders" not in doomed:
            tables["customer_orders"] = reprice_after_loss(t["customer_orders"], remaining, rows)
    return Outcome(report=report.withColumnRenamed("_root", "root"), tables=tables,
                   rejected=judged.filter(~F.col("deleted")).select(
                       F.col("_root").alias("root"), "reason"))


def cascade_delete(t: Tables, roots: DataFrame) -> Outcome:
    """Delete orders (``roots``: a frame of order_id) with their lines.

    A root is refused when a payment refers to it, or else when a production order refers to
    one of its lines; refused roots delete nothing.
    """
    outcome = cascade_delete_rows(t, "customer_orders", roots)
    report = outcome.report.select(
        F.col("root").alias("order_id"), "deleted", "reason",
        F.when(F.col("deleted"), F.col("order_details_deleted")).otherwise(F.lit(0))
        .alias("lines_deleted"))
    return Outcome(report=conform(report, DELETE_COLUMNS), tables=outcome.tables,
                   rejected=outcome.rejected.withColumnRenamed("root", "order_id"))


def order_roots_before(t: Tables, cutoff) -> DataFrame:
    return t.orders_once(F.col("order_date") < F.lit(cutoff)).select("order_id")


# Equivalent SQL (DuckDB): each states a procedure's per-call report ------------------------------

def _create_orders_sql(status: str) -> str:
    return f"""
WITH r AS (SELECT DISTINCT * FROM requests WHERE kind = 'create_order'),
c AS (SELECT r.*, CASE WHEN order_id IS NULL OR customer_id IS NULL OR event_date IS NULL
                            OR ready_date IS NULL THEN 'missing_parameter'
                       WHEN NOT EXISTS (SELECT 1 FROM customers k WHERE k.customer_id = r.customer_id)
                            THEN 'unknown_customer' END AS early
      FROM r),
f AS (SELECT order_id, min(request_id) AS first FROM c WHERE early IS NULL GROUP BY order_id),
x AS (SELECT c.*, coalesce(early, CASE WHEN EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = c.order_id)
                                            OR c.request_id <> f.first THEN 'duplicate_key' END) AS reason
      FROM c LEFT JOIN f ON f.order_id = c.order_id)
SELECT request_id, CASE WHEN reason IS NULL THEN order_id ELSE -1 END AS returned_id,
       reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN customer_id END AS customer_id,
       CASE WHEN reason IS NULL THEN event_date END AS order_date,
       CASE WHEN reason IS NULL THEN ready_date END AS planed_ready_date,
       CASE WHEN reason IS NULL THEN coalesce(discount, 0) END AS discount,
       CASE WHEN reason IS NULL THEN {status} END AS status,
       CASE WHEN reason IS NULL THEN CAST(0 AS DECIMAL(12,2)) END AS price
FROM x
"""


CREATE_ORDERS_SQL = _create_orders_sql("coalesce(status, 'Nowe')")
CREATE_ORDERS_STRICT_SQL = _create_orders_sql("'Nowe'")

def _known(create_sql: str) -> str:
    body = create_sql.replace("SELECT request_id, CASE WHEN reason IS NULL THEN order_id",
                              "SELECT request_id, order_id AS _oid, CASE WHEN reason IS NULL THEN order_id")
    return f"""
created AS (SELECT DISTINCT c._oid AS order_id, c.request_id AS created_by, c.status, c.discount
            FROM ({body}) c WHERE c.accepted),
known AS (SELECT order_id, NULL::BIGINT AS created_by, price, status, discount
          FROM (SELECT DISTINCT * FROM customer_orders)
          UNION ALL SELECT order_id, created_by, CAST(0 AS DECIMAL(12,2)), status, discount FROM created)
"""


_ORDER_OK = ("k.order_id IS NOT NULL AND (k.created_by IS NULL OR k.created_by < r.request_id)")

ADD_ORDER_LINES_SQL = f"""
WITH {_known(CREATE_ORDERS_SQL)},
r AS (SELECT DISTINCT * FROM requests WHERE kind = 'add_order_line'),
c AS (SELECT r.*, p.unit_price AS product_price, p.units_in_stock AS s0,
             CASE WHEN r.product_id IS NULL OR p.product_id IS NULL THEN 'unknown_product'
                  WHEN NOT ({_ORDER_OK}) THEN 'unknown_order'
                  WHEN r.quantity IS NULL OR r.quantity < 0 THEN 'bad_quantity'
                  WHEN r.order_detail_id IS NULL THEN 'missing_parameter' END AS early
      FROM r LEFT JOIN products p ON p.product_id = r.product_id
      LEFT JOIN known k ON k.order_id = r.order_id),
f AS (SELECT order_detail_id, min(request_id) AS first FROM c WHERE early IS NULL GROUP BY 1),
x AS (SELECT c.*, coalesce(early, CASE WHEN c.order_detail_id IS NOT NULL AND (
          EXISTS (SELECT 1 FROM order_details d WHERE d.order_detail_id = c.order_detail_id)
          OR c.request_id <> f.first) THEN 'duplicate_key' END) AS reason
      FROM c LEFT JOIN f ON f.order_detail_id = c.order_detail_id),
a AS (SELECT request_id, s0, quantity,
             coalesce(sum(quantity) OVER (PARTITION BY product_id ORDER BY request_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
      FROM x WHERE reason IS NULL),
b AS (SELECT request_id, CASE WHEN s0 <= 0 THEN s0 ELSE greatest(s0 - prior, 0) END AS stock_before,
             quantity FROM a)
SELECT x.request_id, x.reason IS NULL AS accepted, x.reason,
       CASE WHEN x.reason = 'unknown_product' THEN 50001 END AS error_code,
       CASE WHEN x.reason IS NULL THEN x.product_price END AS unit_price,
       b.stock_before,
       CASE WHEN b.request_id IS NOT NULL THEN least(b.quantity, greatest(b.stock_before, 0)) END AS allocated,
       CASE WHEN b.request_id IS NOT NULL THEN greatest(b.quantity - b.stock_before, 0) END AS shortfall
FROM x LEFT JOIN b ON b.request_id = x.request_id
"""

UPDATE_ORDER_STATUSES_SQL = f"""
WITH {_known(CREATE_ORDERS_SQL)},
r AS (SELECT DISTINCT * FROM requests WHERE kind = 'update_order_status'),
x AS (SELECT r.request_id, r.order_id, r.status,
             CASE WHEN r.order_id IS NULL OR r.status IS NULL THEN 'missing_parameter'
                  WHEN NOT ({_ORDER_OK}) THEN 'unknown_order' END AS reason
      FROM r LEFT JOIN known k ON k.order_id = r.order_id),
ev AS (SELECT order_id, coalesce(created_by, -1) AS request_id, status, TRUE AS seed FROM known
       WHERE order_id IN (SELECT order_id FROM x WHERE reason IS NULL)
       UNION ALL SELECT order_id, request_id, status, FALSE FROM x WHERE reason IS NULL),
ch AS (SELECT request_id, lag(status) OVER (PARTITION BY order_id ORDER BY request_id) AS old_status,
              status AS new_status, seed FROM ev)
SELECT x.request_id, x.order_id, x.reason IS NULL AS accepted, x.reason, ch.old_status, ch.new_status
FROM x LEFT JOIN (SELECT * FROM ch WHERE NOT seed) ch ON ch.request_id = x.request_id
"""

UPDATE_ORDER_STATUSES_STRICT_SQL = f"""
WITH s AS ({UPDATE_ORDER_STATUSES_SQL.replace(_known(CREATE_ORDERS_SQL), _known(CREATE_ORDERS_STRICT_SQL))}),
u AS (SELECT order_id, sum(quantity) AS units FROM (SELECT DISTINCT * FROM order_details)
      WHERE product_id IN (SELECT product_id FROM products) GROUP BY order_id)
SELECT s.*, CASE WHEN NOT accepted THEN NULL
                 WHEN new_status = 'Zakończone' AND old_status IS DISTINCT FROM 'Zakończone'
                 THEN coalesce(units, 0) ELSE 0 END AS units_deducted
FROM s LEFT JOIN u ON u.order_id = s.order_id
"""

REGISTER_PAYMENTS_SQL = f"""
WITH {_known(CREATE_ORDERS_SQL)},
r AS (SELECT DISTINCT * FROM requests WHERE kind = 'register_payment'),
c AS (SELECT r.*, CASE WHEN NOT ({_ORDER_OK}) THEN 'unknown_order'
                       WHEN r.amount IS NULL OR r.event_date IS NULL THEN 'missing_parameter'
                       WHEN r.amount < 0 THEN 'bad_amount' END AS early
      FROM r LEFT JOIN known k ON k.order_id = r.order_id),
f AS (SELECT payment_id, min(request_id) AS first FROM c WHERE early IS NULL GROUP BY 1),
x AS (SELECT c.*, coalesce(early, CASE WHEN c.payment_id IS NOT NULL AND (
          EXISTS (SELECT 1 FROM payments p WHERE p.payment_id = c.payment_id)
          OR c.request_id <> f.first) THEN 'duplicate_key' END) AS reason
      FROM c LEFT JOIN f ON f.payment_id = c.payment_id)
SELECT request_id, payment_id, order_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason = 'unknown_order' THEN 50002 END AS error_code,
       CASE WHEN reason IS NULL THEN coalesce(status, 'Zrealizowana') END AS payment_status,
       CASE WHEN reason IS NULL THEN 'Opłacone' END AS order_status_after
FROM x
"""

REGISTER_PAYMENTS_STRICT_SQL = f"""
WITH {_known(CREATE_ORDERS_STRICT_SQL)},
r AS (SELECT DISTINCT * FROM requests WHERE kind = 'register_payment'),
c AS (SELECT r.*, k.price AS order_price, k.status AS order_status,
             CASE WHEN NOT ({_ORDER_OK}) THEN 'unknown_order'
                  WHEN r.amount IS NULL THEN 'missing_parameter'
                  WHEN r.amount < 0 THEN 'bad_amount' END AS early
      FROM r LEFT JOIN known k ON k.order_id = r.order_id),
f AS (SELECT payment_id, min(request_id) AS first FROM c WHERE early IS NULL GROUP BY 1),
x AS (SELECT c.*, coalesce(early, CASE WHEN c.payment_id IS NOT NULL AND (
          EXISTS (SELECT 1 FROM payments p WHERE p.payment_id = c.payment_id)
          OR c.request_id <> f.first) THEN 'duplicate_key' END) AS reason
      FROM c LEFT JOIN f ON f.payment_id = c.payment_id),
st AS (SELECT order_id, sum(price) AS settled FROM (SELECT DISTINCT * FROM payments)
       WHERE status = 'Zrealizowana' GROUP BY 1),
a AS (SELECT x.request_id, coalesce(st.settled, 0) + sum(x.amount) OVER (
             PARTITION BY x.order_id ORDER BY x.request_id ROWS UNBOUNDED PRECEDING) AS settled_total,
             x.order_price, x.order_status
      FROM x LEFT JOIN st ON st.order_id = x.order_id WHERE x.reason IS NULL)
SELECT x.request_id, x.order_id, x.reason IS NULL AS accepted, x.reason,
       CASE WHEN x.reason IS NULL THEN coalesce(x.event_date, x.issued_at) END AS payment_date,
       a.settled_total,
       CASE WHEN a.settled_total >= a.order_price THEN 'Opłacone' ELSE a.order_status END AS order_status_after
FROM x LEFT JOIN a ON a.request_id = x.request_id
"""


def _production_sql(strict: bool) -> str:
    first = "WHEN r.order_detail_id IS NULL THEN 'missing_parameter'" if strict else ""
    return f"""
WITH r AS (SELECT DISTINCT * FROM requests WHERE kind = 'create_production_order'),
c AS (SELECT r.*, CASE {first}
                  WHEN r.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id)
                       THEN 'unknown_product'
                  WHEN r.order_detail_id IS NOT NULL AND NOT EXISTS (
                       SELECT 1 FROM order_details d WHERE d.order_detail_id = r.order_detail_id)
                       THEN 'unknown_line'
                  WHEN r.quantity IS NULL OR r.quantity < 0 THEN 'bad_quantity' END AS early
      FROM r),
f AS (SELECT production_order_id, min(request_id) AS first FROM c WHERE early IS NULL GROUP BY 1),
x AS (SELECT c.*, coalesce(early, CASE WHEN c.production_order_id IS NOT NULL AND (
          EXISTS (SELECT 1 FROM production_orders p WHERE p.production_order_id = c.production_order_id)
          OR c.request_id <> f.first) THEN 'duplicate_key' END) AS reason
      FROM c LEFT JOIN f ON f.production_order_id = c.production_order_id)
"""


CREATE_PRODUCTION_ORDERS_SQL = _production_sql(False) + """
SELECT x.request_id, x.production_order_id, x.reason IS NULL AS accepted, x.reason,
       CAST(CASE WHEN x.reason IS NOT NULL THEN NULL WHEN p.units_per_day <= 0 THEN 0
                 ELSE ceil(CAST(x.quantity AS DECIMAL(38,6)) / p.units_per_day) END AS INTEGER) AS production_days
FROM x LEFT JOIN products p ON p.product_id = x.product_id
"""

CREATE_PRODUCTION_ORDERS_STRICT_SQL = _production_sql(True) + """
SELECT request_id, production_order_id, order_detail_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN 'W produkcji' END AS line_status_after
FROM x
"""

CLOSE_PRODUCTION_ORDERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM requests WHERE kind = 'close_production_order'),
x AS (SELECT r.request_id, r.production_order_id, po.product_id, r.quantity,
             CASE WHEN r.production_order_id IS NULL OR po.production_order_id IS NULL
                       THEN 'unknown_production_order'
                  WHEN r.quantity IS NULL OR r.quantity < 0 THEN 'bad_quantity' END AS reason
      FROM r LEFT JOIN (SELECT DISTINCT production_order_id, product_id FROM production_orders) po
           ON po.production_order_id = r.production_order_id),
a AS (SELECT x.request_id, p.units_in_stock + sum(x.quantity) OVER (
             PARTITION BY x.product_id ORDER BY x.request_id ROWS UNBOUNDED PRECEDING) AS stock_after
      FROM x JOIN products p ON p.product_id = x.product_id WHERE x.reason IS NULL)
SELECT x.request_id, x.production_order_id, x.product_id, x.reason IS NULL AS accepted, x.reason,
       a.stock_after
FROM x LEFT JOIN a ON a.request_id = x.request_id
"""

INCREASE_STOCK_SQL = """
WITH r AS (SELECT DISTINCT * FROM requests WHERE kind = 'increase_stock' AND product_id IS NOT NULL),
x AS (SELECT r.product_id, r.quantity, p.units_in_stock,
             p.product_id IS NOT NULL AND r.quantity IS NOT NULL AND r.quantity >= 0 AS ok
      FROM r LEFT JOIN products p ON p.product_id = r.product_id)
SELECT product_id, any_value(units_in_stock) AS old_stock,
       sum(CASE WHEN ok THEN quantity ELSE 0 END) AS added_quantity,
       any_value(units_in_stock) + sum(CASE WHEN ok THEN quantity ELSE 0 END) AS new_stock,
       sum(CASE WHEN ok THEN 0 ELSE 1 END) AS rejected_count
FROM x GROUP BY product_id
"""

# The all-or-nothing fold is stated as a recursive walk over each product's calls in order.
DECREASE_STOCK_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT * FROM requests WHERE kind = 'decrease_stock'),
x AS (SELECT r.request_id, r.product_id, r.quantity, p.units_in_stock AS s0,
             CASE WHEN r.product_id IS NULL OR p.product_id IS NULL THEN 'unknown_product'
                  WHEN r.quantity IS NULL OR r.quantity < 0 THEN 'bad_quantity' END AS early
      FROM r LEFT JOIN products p ON p.product_id = r.product_id),
v AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY request_id) AS k
      FROM x WHERE early IS NULL),
walk AS (SELECT product_id, k, request_id, s0 AS before,
                CASE WHEN s0 >= quantity THEN s0 - quantity ELSE s0 END AS after
         FROM v WHERE k = 1
         UNION ALL
         SELECT v.product_id, v.k, v.request_id, w.after,
                CASE WHEN w.after >= v.quantity THEN w.after - v.quantity ELSE w.after END
         FROM walk w JOIN v ON v.product_id = w.product_id AND v.k = w.k + 1)
SELECT x.request_id, x.product_id, x.quantity,
       coalesce(x.early, CASE WHEN w.before < x.quantity THEN 'insufficient_stock' END) IS NULL AS accepted,
       coalesce(x.early, CASE WHEN w.before < x.quantity THEN 'insufficient_stock' END) AS reason,
       CASE WHEN x.early = 'unknown_product' THEN 50003
            WHEN x.early IS NULL AND w.before < x.quantity THEN 50004 END AS error_code,
       w.before AS stock_before, w.after AS stock_after
FROM x LEFT JOIN walk w ON w.request_id = x.request_id
"""

CASCADE_DELETE_SQL = """
WITH roots AS (SELECT DISTINCT order_id FROM customer_orders WHERE order_date < TIMESTAMP '2021-04-01 00:00:00'),
l AS (SELECT DISTINCT * FROM order_details WHERE order_id IN (SELECT order_id FROM roots)),
x AS (SELECT r.order_id,
             CASE WHEN EXISTS (SELECT 1 FROM payments p WHERE p.order_id = r.order_id) THEN 'held_by_payment'
                  WHEN EXISTS (SELECT 1 FROM l JOIN production_orders po ON po.order_detail_id = l.order_detail_id
                               WHERE l.order_id = r.order_id) THEN 'held_by_production_order' END AS reason,
             (SELECT count(*) FROM l WHERE l.order_id = r.order_id) AS n
      FROM roots r)
SELECT order_id, reason IS NULL AS deleted, reason,
       CASE WHEN reason IS NULL THEN n ELSE 0 END AS lines_deleted
FROM x
"""

ADD_ORDER_LINES_STRICT_SQL = f"""
WITH {_known(CREATE_ORDERS_STRICT_SQL)},
r AS (SELECT DISTINCT * FROM requests WHERE kind = 'add_order_line'),
c AS (SELECT r.*, CASE WHEN r.product_id IS NULL OR p.product_id IS NULL THEN 'unknown_product'
                       WHEN NOT ({_ORDER_OK}) THEN 'unknown_order'
                       WHEN r.quantity IS NULL OR r.quantity < 0 THEN 'bad_quantity'
                       WHEN r.unit_price IS NULL OR r.order_detail_id IS NULL THEN 'missing_parameter'
                       WHEN p.units_in_stock < r.quantity THEN 'insufficient_stock' END AS early
      FROM r LEFT JOIN products p ON p.product_id = r.product_id
      LEFT JOIN known k ON k.order_id = r.order_id),
f AS (SELECT order_detail_id, min(request_id) AS first FROM c WHERE early IS NULL GROUP BY 1),
x AS (SELECT c.*, coalesce(early, CASE WHEN c.order_detail_id IS NOT NULL AND (
          EXISTS (SELECT 1 FROM order_details d WHERE d.order_detail_id = c.order_detail_id)
          OR c.request_id <> f.first) THEN 'duplicate_key' END) AS reason
      FROM c LEFT JOIN f ON f.order_detail_id = c.order_detail_id),
new AS (SELECT order_detail_id, order_id, product_id, quantity, unit_price FROM x WHERE reason IS NULL),
l AS (SELECT order_detail_id, order_id, product_id, quantity, unit_price
      FROM (SELECT DISTINCT * FROM order_details) UNION ALL SELECT * FROM new),
tot AS (SELECT l.order_id, CAST(round(sum(l.quantity * l.unit_price * (1 - k.discount)), 2) AS DECIMAL(12,2)) AS price
        FROM l JOIN known k ON k.order_id = l.order_id
        WHERE l.order_id IN (SELECT order_id FROM new) GROUP BY l.order_id)
SELECT x.request_id, x.order_id, x.reason IS NULL AS accepted, x.reason,
       CASE WHEN x.reason IS NULL THEN tot.price END AS order_price_after
FROM x LEFT JOIN tot ON tot.order_id = x.order_id
"""
