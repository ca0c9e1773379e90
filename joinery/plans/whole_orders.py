"""New orders that are taken with all their lines or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.functions.frames import conform, cut
from joinery.operators import procedures as P
from joinery.operators.procedures import Outcome
from joinery.sources.store import Store
from joinery.sources.tables import Tables

PLACED_COLUMNS = ("order_id bigint, placed boolean, failed_request_id bigint, reason string, lines_count bigint, "
                  "price decimal(12,2)")


def place_whole_orders(t: Tables) -> Outcome:
    """Judge every order that the log creates by all its calls, under the strict rules.

    ``tables`` are feeds of the orders and lines to add, for one commit of a store; ``rejected`` has all calls of refused
    orders with the reason of the first one that failed.
    """
    created = P._create_rows(t, P.STRICT)
    outcome = P.add_order_lines_strict(t)
    asked = created.where("order_id IS NOT NULL").select("request_id", "kind", "order_id", "reason")
    lines = outcome.report.join(asked.select("order_id").distinct(), "order_id", "left_semi").select(
        "request_id", F.lit("add_order_line").alias("kind"), "order_id", "reason", "order_price_after")
    calls = cut(asked.unionByName(lines, allowMissingColumns=True))
    failed = F.col("reason").isNotNull()
    judged = cut(calls.groupBy("order_id").agg(
        F.min(F.when(failed, F.struct("request_id", "reason"))).alias("x"),
        F.count_if(F.col("kind") == "add_order_line").alias("lines_count"), F.max("order_price_after").alias("_price")).select(
        "order_id", F.col("x").isNull().alias("placed"), F.col("x.request_id").alias("failed_request_id"), "x.reason",
        "lines_count", F.when(F.col("x").isNull(), F.coalesce("_price", F.lit(0))).cast("decimal(12,2)").alias("price")))
    placed = judged.where("placed").select("order_id", F.col("price").alias("_price"))
    orders = created.where("accepted").join(placed, "order_id").withColumn("price", F.col("_price")).withColumn(
        "collect_date", F.lit(None))
    new_lines = P._new_lines(P._line_rows(t, P.STRICT), P.STRICT).join(placed, "order_id", "left_semi")
    return Outcome(
        report=conform(judged, PLACED_COLUMNS),
        tables={"customer_orders": _added(t["customer_orders"], orders), "order_details": _added(t["order_details"], new_lines)},
        rejected=calls.drop("reason").join(judged.where("NOT placed").select("order_id", "reason"), "order_id").select(
            "request_id", "kind", "order_id", "reason"))


def _added(table: DataFrame, rows: DataFrame) -> DataFrame:
    row = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema])
    return rows.select(F.lit(None).cast(table.select(F.struct(*table.columns).alias("x")).schema["x"].dataType).alias("before"),
                       row.alias("after"))


def take_orders(store: Store, t: Tables, name: str) -> tuple[DataFrame, DataFrame]:
    """Add the orders of the log that can be placed whole to the store, in one commit called ``name``.

    Returns the verdict on every order, and the calls of refused ones.
    """
    outcome = place_whole_orders(t)
    store.apply(name, outcome.tables)
    return outcome.report, outcome.rejected


# Equivalent SQL (DuckDB) -------------------------------------------------------------------------

PLACE_WHOLE_ORDERS_SQL = f"""
WITH c AS ({P.CREATE_ORDERS_STRICT_SQL}), l AS ({P.ADD_ORDER_LINES_STRICT_SQL}),
r AS (SELECT DISTINCT request_id, order_id FROM requests),
calls AS (SELECT r.order_id, c.request_id, c.reason, 0 AS line, NULL AS price FROM c JOIN r USING (request_id)
          WHERE r.order_id IS NOT NULL
          UNION ALL SELECT order_id, request_id, reason, 1, order_price_after FROM l)
SELECT order_id, count(reason) = 0 AS placed, min(request_id) FILTER (reason IS NOT NULL) AS failed_request_id,
       arg_min(reason, request_id) FILTER (reason IS NOT NULL) AS reason, sum(line) AS lines_count,
       CASE WHEN count(reason) = 0 THEN coalesce(max(price), 0) END AS price
FROM calls WHERE order_id IN (SELECT order_id FROM calls WHERE line = 0) GROUP BY order_id
"""
