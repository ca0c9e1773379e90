"""The streaming jobs.

Two shapes are used:

* **Running sums** (paid orders, production receipts, order balances): a streaming aggregation
  whose state lives in the checkpoint's state store, kept by id alone; each micro-batch's changed
  sums are written as one batch folder, and the current sum of a key is its row in the newest
  batch.  Prices and ordered quantities are joined when the result is read, so a change in them
  never starts a sum anew.  Sums do not depend on arrival order.
* **Recomputed months** (period sales): each micro-batch lands its rows by the month of their order
  and recomputes exactly the months it affects; the current rows of a month are those of the newest
  batch that recomputed it.

Outcomes that depend on the order of calls (stock allocation, status transitions) are in
:mod:`joinery.streaming.ledgers`.

Redelivered copies count once: by a deduplicating state store where the stream itself must be
clean, and by the batch operators' own copy rules where the log is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinery import labels, schema
from joinery.functions.frames import conform
from joinery.operators import periods
from joinery.operators.procedures import settled_before
from joinery.sources.tables import Tables
from joinery.streaming.runner import (StreamFolders, latest_per_key, read_batches,
                                      rows_of_latest_batch, run_until_caught_up, table_stream,
                                      write_batch)

PAID_COLUMNS = "order_id bigint, settled_total decimal(20,2), paid boolean"


def once_per_call(calls: DataFrame, watermark: str | None) -> DataFrame:
    """One row per request_id.

    By default every request_id stays in the state store, so a copy delivered however late
    counts once.  With ``watermark`` (a delay such as ``"7 days"`` on issued_at) state is dropped
    once the watermark passes; copies later than that are no longer recognised, and calls later
    than that are dropped, so use it only where redelivery and lateness are bounded.
    """
    if watermark is None:
        return calls.dropDuplicates(["request_id"])
    # Watermarks need a zoned timestamp; issued_at has none, so a cast copy carries it.
    timed = calls.withColumn("_event_time", F.col("issued_at").cast("timestamp"))
    return (timed.withWatermark("_event_time", watermark)
            .dropDuplicatesWithinWatermark(["request_id"]).drop("_event_time"))


def stream_paid_orders(t: Tables, source: str, folders: StreamFolders,
                       files_per_batch: int | None = None,
                       watermark: str | None = None) -> DataFrame:
    """Per stored order with streamed payment calls: settled total and whether it is paid."""
    spark = t.spark
    calls = (once_per_call(table_stream(spark, source, "requests", files_per_batch)
                           .filter(F.col("kind") == "register_payment"), watermark)
             .filter(F.col("amount").isNotNull())
             .withColumn("status", F.coalesce(F.col("status"), F.lit(labels.PAYMENT_SETTLED))))
    stored = (t.orders_once().select("order_id", "price")
              .join(settled_before(t), "order_id", "left")
              .withColumn("_stored_settled", F.coalesce(F.col("_stored_settled"), F.lit(0))))
    totals = (calls.join(stored.select("order_id"), "order_id", "inner")
              .groupBy("order_id")
              .agg(F.sum(F.when(F.col("status") == labels.PAYMENT_SETTLED, F.col("amount"))
                         .otherwise(F.lit(0))).alias("_new")))
    path = folders.output("updates")
    run_until_caught_up(totals, folders, lambda df, bid: write_batch(df, path, bid), "update")
    now = latest_per_key(read_batches(spark, path, "order_id bigint, _new decimal(20,2)"), ["order_id"])
    settled = F.col("_stored_settled") + F.col("_new")
    return conform(now.join(stored, "order_id").select(
        "order_id", settled.alias("settled_total"), (settled >= F.col("price")).alias("paid")), PAID_COLUMNS)


RECEIPT_COLUMNS = "production_order_id bigint, product_id bigint, received_quantity bigint, completed boolean"
CREDIT_COLUMNS = "product_id bigint, credited bigint"


def stream_production_receipts(t: Tables, source: str, folders: StreamFolders,
                               files_per_batch: int | None = None) -> DataFrame:
    """Per production order with streamed output: output so far and whether it is complete.

    A second query writes each micro-batch's stock credits per product, once per batch.  An
    output record is keyed by run and production order, so a redelivered record counts once.
    """
    spark = t.spark
    orders = t["production_orders"].dropDuplicates(["production_order_id"]).select(
        "production_order_id", "product_id", F.col("quantity").alias("_ordered"))
    output = (table_stream(spark, source, "production_details", files_per_batch)
              .dropDuplicates(["production_id", "production_order_id"])
              .select("production_order_id", "quantity")
              .join(orders, "production_order_id", "inner"))
    progress = output.groupBy("production_order_id").agg(F.sum("quantity").alias("received_quantity"))
    updates, credits = folders.output("updates"), folders.output("stock_credits")
    run_until_caught_up(progress, folders, lambda df, bid: write_batch(df, updates, bid),
                        "update", name="progress")

    def credit(df, bid):
        write_batch(df.groupBy("product_id").agg(F.sum("quantity").alias("credited")), credits, bid)

    run_until_caught_up(output, folders, credit, name="credits")
    now = latest_per_key(read_batches(spark, updates, "production_order_id bigint, received_quantity bigint"),
                         ["production_order_id"])
    return conform(now.join(orders, "production_order_id").withColumn(
        "completed", F.col("received_quantity") >= F.col("_ordered")), RECEIPT_COLUMNS)


def stock_credits(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Stock credited per product by all micro-batches so far."""
    return (read_batches(spark, folders.output("stock_credits"), CREDIT_COLUMNS)
            .groupBy("product_id").agg(F.sum("credited").alias("credited")))


BALANCE_COLUMNS = (
    "order_id bigint, order_total decimal(12,2), paid_amount decimal(20,2), "
    "outstanding_amount decimal(21,2)"
)


def stream_order_balances(t: Tables, source: str, folders: StreamFolders,
                          files_per_batch: int | None = None) -> DataFrame:
    """Paid (not cancelled) and outstanding amounts per order, from payments as they arrive."""
    spark = t.spark
    orders = t.orders_once().select("order_id", F.col("price").alias("order_total"))
    payments = (table_stream(spark, source, "payments", files_per_batch)
                .dropDuplicates(["payment_id"]).join(orders.select("order_id"), "order_id", "inner"))
    sums = (payments.groupBy("order_id")
            .agg(F.sum(F.when(F.col("status") != labels.PAYMENT_CANCELLED, F.col("price"))
                       .otherwise(F.lit(0))).alias("paid_amount")))
    path = folders.output("updates")
    run_until_caught_up(sums, folders, lambda df, bid: write_batch(df, path, bid), "update")
    now = latest_per_key(read_batches(spark, path, "order_id bigint, paid_amount decimal(20,2)"), ["order_id"])
    return conform(now.join(orders, "order_id").withColumn(
        "outstanding_amount", F.col("order_total") - F.col("paid_amount")), BALANCE_COLUMNS)


INGEST_COLUMNS = schema.TABLE_DDL["requests"]


def _malformed():
    return (F.col("request_id").isNull() | F.col("kind").isNull() | F.col("issued_at").isNull()
            | ~F.col("kind").isin(*schema.REQUEST_KINDS))


def stream_ingest_requests(t: Tables, source: str, folders: StreamFolders,
                           files_per_batch: int | None = None,
                           watermark: str | None = None) -> DataFrame:
    """Land the request log: malformed rows quarantined, one row per request_id landed."""
    spark = t.spark
    log = table_stream(spark, source, "requests", files_per_batch)
    quarantine, landed = folders.output("quarantine"), folders.output("landed")
    run_until_caught_up(log.filter(F.coalesce(_malformed(), F.lit(True))), folders,
                        lambda df, bid: write_batch(df, quarantine, bid), name="quarantine")
    clean = once_per_call(log.filter(~F.coalesce(_malformed(), F.lit(True))), watermark)
    run_until_caught_up(clean, folders, lambda df, bid: write_batch(df, landed, bid),
                        name="landed")
    return conform(read_batches(spark, landed, INGEST_COLUMNS), INGEST_COLUMNS)


# Period sales -----------------------------------------------------------------------------------

SALES_COLUMNS = periods.SALES_COLUMNS


def stream_sales_by_period(t: Tables, source: str, folders: StreamFolders,
                           files_per_batch: int | None = None) -> DataFrame:
    """Sales per group and period as order lines arrive; arriving lines revise their months.

    Lines land partitioned by the calendar month of their order, so a micro-batch recomputes
    only the months its lines belong to (net shares depend on all lines of an order, and an
    order lies in one month).
    """
    spark = t.spark
    landed, results, touched = (folders.output("landed"), folders.output("results"),
                                folders.output("touched"))
    months = t.orders_once().select("order_id", F.year("order_date").alias("order_year"),
                                    F.month("order_date").alias("order_month"))

    def handle(batch: DataFrame, batch_id: int):
        dated = batch.join(months, "order_id", "inner")
        affected = dated.select("order_year", "order_month").distinct()
        write_batch(dated, landed, batch_id, ["order_year", "order_month"])
        lines = (spark.read.schema(dated.schema).parquet(landed).join(F.broadcast(affected),
                                                 ["order_year", "order_month"], "left_semi")
                 .select(*schema.struct("order_details").fieldNames()))
        sales = periods.sales_by_period(t.replace(order_details=lines))
        write_batch(sales, results, batch_id)
        write_batch(affected, touched, batch_id)

    stream = table_stream(spark, source, "order_details", files_per_batch)
    run_until_caught_up(stream, folders, handle)
    rows = read_batches(spark, results, SALES_COLUMNS).withColumnRenamed(
        "year", "order_year").withColumnRenamed("month", "order_month")
    current = rows_of_latest_batch(
        rows, read_batches(spark, touched, "order_year int, order_month int"),
        ["order_year", "order_month"])
    current = current.withColumnRenamed("order_year", "year").withColumnRenamed(
        "order_month", "month")
    return conform(current, SALES_COLUMNS)


__all__ = ["stream_paid_orders", "stream_production_receipts", "stream_order_balances",
           "stream_ingest_requests", "stream_sales_by_period", "stock_credits"]
