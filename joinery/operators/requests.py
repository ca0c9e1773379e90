"""The request log: one row per call to the order system, applied in request_id order.

Redelivered copies share a request_id and are exact copies, so one row per id is kept.  Rows
stored late keep their place by request_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinery import schema
from joinery.functions.frames import conform
from joinery.sources.tables import Tables

LOG_COLUMNS = schema.TABLE_DDL["requests"]
DEDUPED_COLUMNS = LOG_COLUMNS + ", arrival_rank bigint"


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``position``: the 1-based place of each row in the stored log.

    Uses the file scan's row index; several files are taken in file-name order, offset by the
    row counts of the files before them (a small per-file table, not a global sort).
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    sizes = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (tagged.join(offsets, "_file")
            .withColumn("position", F.col("_off") + F.col("_row") + 1)
            .drop("_file", "_row", "_off"))


def dedupe_requests(t: Tables) -> DataFrame:
    """One row per call, ordered by request_id, with the position of its first stored copy."""
    logged = t["requests"]
    positioned = logged if "position" in logged.columns else with_file_position(logged)
    cols = [c for c in positioned.columns if c != "position"]
    firsts = positioned.groupBy("request_id").agg(
        F.min_by(F.struct(*[c for c in cols if c != "request_id"]), "position").alias("r"),
        F.min("position").alias("arrival_rank"))
    out = firsts.select("request_id", "r.*", "arrival_rank")
    return conform(out, DEDUPED_COLUMNS).orderBy("request_id")


def calls(t: Tables, kind: str) -> DataFrame:
    """Distinct calls of one kind (exact kind text)."""
    return t.requests_once(F.col("kind") == kind)


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


REJECTION_COLUMNS = "request_id bigint, kind string, reason string"


def screen_requests(t: Tables) -> DataFrame:
    """Every distinct request with the first failing check as ``reason`` (NULL when it passes)."""
    req = t.requests_once()
    customers = t["customers"].select("customer_id", F.lit(True).alias("_cust")).distinct()
    products = t["products"].select("product_id", F.lit(True).alias("_prod")).distinct()
    stored = t["customer_orders"].select("order_id", F.lit(-1).cast("long").alias("_since"))
    created = (req.filter(F.col("kind") == "create_order").filter(F.col("order_id").isNotNull())
               .groupBy("order_id").agg(F.min("request_id").alias("_since")))
    known_orders = stored.unionByName(created).groupBy("order_id").agg(
        F.min("_since").alias("_since"))
    production = t["production_orders"].select(
        "production_order_id", F.lit(True).alias("_po")).distinct()
    r = (req.join(customers, "customer_id", "left").join(products, "product_id", "left")
         .join(known_orders, "order_id", "left").join(production, "production_order_id", "left"))

    kind = F.col("kind")
    missing = F.lit(False)
    for k in schema.REQUEST_KINDS:
        absent = None
        for p in schema.required_parameters(k):
            absent = F.col(p).isNull() if absent is None else (absent | F.col(p).isNull())
        missing = F.when(kind == k, absent).otherwise(missing)
    reason = first_reason(
        (~kind.isin(*schema.REQUEST_KINDS) | kind.isNull(), "unknown_kind"),
        (missing, "missing_parameter"),
        (F.col("quantity") < 0, "bad_quantity"),
        (F.col("amount") < 0, "bad_amount"),
        (F.col("customer_id").isNotNull() & F.col("_cust").isNull(), "unknown_customer"),
        (F.col("product_id").isNotNull() & F.col("_prod").isNull(), "unknown_product"),
        (F.col("order_id").isNotNull() & (kind != "create_order")
         & (F.col("_since").isNull() | (F.col("_since") >= F.col("request_id"))), "unknown_order"),
        ((kind == "close_production_order") & F.col("_po").isNull(), "unknown_production_order"),
    )
    return r.withColumn("reason", reason).drop("_cust", "_prod", "_since", "_po")


def request_rejections(t: Tables) -> DataFrame:
    """Requests that fail screening, with the first failing check."""
    return conform(screen_requests(t).filter(F.col("reason").isNotNull()), REJECTION_COLUMNS)


# Equivalent SQL (DuckDB) -------------------------------------------------------------------------

def _missing_sql() -> str:
    branches = []
    for kind in schema.REQUEST_KINDS:
        absent = " OR ".join(f"{p} IS NULL" for p in schema.required_parameters(kind))
        branches.append(f"WHEN kind = '{kind}' THEN ({absent})")
    return "CASE " + " ".join(branches) + " ELSE FALSE END"


_KINDS = ", ".join(f"'{k}'" for k in schema.REQUEST_KINDS)

REQUEST_REJECTIONS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM requests),
created AS (SELECT order_id, min(request_id) AS since FROM r
            WHERE kind = 'create_order' AND order_id IS NOT NULL GROUP BY order_id),
x AS (SELECT r.request_id, r.kind,
             CASE WHEN r.kind IS NULL OR r.kind NOT IN ({_KINDS}) THEN 'unknown_kind'
                  WHEN {_missing_sql()} THEN 'missing_parameter'
                  WHEN r.quantity < 0 THEN 'bad_quantity'
                  WHEN r.amount < 0 THEN 'bad_amount'
                  WHEN r.customer_id IS NOT NULL
                       AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id)
                       THEN 'unknown_customer'
                  WHEN r.product_id IS NOT NULL
                       AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id)
                       THEN 'unknown_product'
                  WHEN r.order_id IS NOT NULL AND r.kind <> 'create_order'
                       AND NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = r.order_id)
                       AND NOT EXISTS (SELECT 1 FROM created c WHERE c.order_id = r.order_id
                                       AND c.since < r.request_id)
                       THEN 'unknown_order'
                  WHEN r.kind = 'close_production_order'
                       AND NOT EXISTS (SELECT 1 FROM production_orders po
                                       WHERE po.production_order_id = r.production_order_id)
                       THEN 'unknown_production_order' END AS reason
      FROM r)
SELECT * FROM x WHERE reason IS NOT NULL
"""
