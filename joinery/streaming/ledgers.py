"""Streams that keep, per product or order, what later calls depend on.

A call's outcome depends on all calls with lower ids, and calls come late.  So the state store holds each key's calls
in order, and a call that comes late revises only what it changes.  Which orders exist by when, and which call gets a
line id, is settled before by streams of their own; all of them tolerate rows that are delivered again.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from joinery import labels
from joinery.functions.frames import conform
from joinery.operators import procedures, triggers
from joinery.operators.requests import first_reason
from joinery.sources.tables import Tables
from joinery.streaming.runner import (StreamFolders, batch_stream, latest_per_key, read_batches, run_until_caught_up,
                                      table_stream, write_batch)


def calls_of_known_orders(t: Tables, source: str, kind: str, files_per_batch: int | None) -> DataFrame:
    """Streamed calls of one kind whose order exists by then, with ``since`` and ``first_status``.

    These tell the call that created the order (-1 for stored ones) and the status it had then.  A call may come before
    the one that creates its order, and again for each further valid creation of it.
    """
    log = table_stream(t.spark, source, "requests", files_per_batch)
    calls = log.where(F.col("kind") == kind).drop("kind")
    stored = t.orders_once().select("order_id", F.lit(-1).cast("long").alias("since"), F.col("status").alias("first_status"))
    created = log.where((F.col("kind") == "create_order") & F.col("event_date").isNotNull() & F.col("ready_date").isNotNull()).join(
        t["customers"].select("customer_id").distinct(), "customer_id").join(stored, "order_id", "left_anti").select(
        F.col("order_id").alias("_order"), F.col("request_id").alias("since"),
        F.coalesce("status", F.lit(labels.ORDER_NEW)).alias("first_status"))
    later = calls.join(stored, "order_id", "left_anti").join(
        created, (F.col("order_id") == F.col("_order")) & (F.col("since") < F.col("request_id"))).drop("_order")
    return calls.join(stored, "order_id").unionByName(later)


# Stock per product ------------------------------------------------------------------------------

#: Calls whose ids share all but the last digits are kept together: so many ids make up one entry of the state.
SPAN = 10_000
LINE = ("request_id bigint, order_id bigint, order_detail_id bigint, product_id bigint, quantity bigint, "
        "issued_at timestamp_ntz, known_product boolean, taken boolean, price decimal(10,2), units_in_stock bigint")
CLAIM = ("order_detail_id bigint, request_id bigint, winner bigint, quantity bigint, units_in_stock bigint, claims bigint, "
         "product_id bigint")
SHARE = "request_id bigint, stock_before bigint, allocated bigint, shortfall bigint"


class StockLedger(StatefulProcessor):
    """Hands out one product's stock to its calls in order, as :func:`procedures.allocate_stock` does."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.calls = handle.getMapState("calls", "span bigint", "ids array<bigint>, lines array<bigint>, units array<bigint>")
        self.sums = handle.getMapState("sums", "span bigint", "units bigint")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        sums = {k[0]: v[0] for k, v in self.sums.iterator()}
        spans: dict[int, dict[int, tuple[int, int]]] = {}
        change: dict[int, int] = {}  # units by which a call's own quantity has grown
        stock = 0

        def span(number: int) -> dict[int, tuple[int, int]]:
            if number not in spans:
                found = self.calls.getValue((number,)) if number in sums else None
                spans[number] = {i: (line, units) for i, line, units in zip(*found)} if found else {}
            return spans[number]

        for row in rows:
            stock = row.units_in_stock
            if row.claims > 1:  # another call may have had the line id
                for number in list(sums):
                    for i in [i for i, (line, _) in span(number).items() if line == row.order_detail_id and i != row.request_id]:
                        change[i] = change.get(i, 0) - span(number).pop(i)[1]
            own = span(row.request_id // SPAN)
            if row.winner == key[0] and row.request_id not in own:
                own[row.request_id] = row.order_detail_id, row.quantity
                change[row.request_id] = change.get(row.request_id, 0) + row.quantity
                sums.setdefault(row.request_id // SPAN, 0)
        if not change:
            return
        for number in {i // SPAN for i in change}:
            calls = spans[number]
            sums[number] = sum(units for _, units in calls.values())
            self.calls.updateValue((number,), (list(calls), [c[0] for c in calls.values()], [c[1] for c in calls.values()]))
            self.sums.updateValue((number,), (sums[number],))
        first, left = min(change), len(change)
        now = sum(units for number, units in sums.items() if number < first // SPAN)
        grown = 0
        for number in sorted(n for n in sums if n >= first // SPAN):
            calls = span(number)
            for i in sorted(calls.keys() | {i for i in change if i // SPAN == number}):
                before = stock if stock <= 0 else max(stock - now, 0)
                if i in calls and (i in change or stock > 0 and before != max(stock - now + grown, 0)):
                    units = calls[i][1]
                    yield Row(request_id=i, stock_before=before, allocated=min(units, max(before, 0)), shortfall=max(units - before, 0))
                now += calls[i][1] if i in calls else 0
                grown += change.get(i, 0)
                left -= i in change
                if not left and (stock <= 0 or grown == 0 or min(now, now - grown) >= stock):
                    return  # nothing changes for later calls

    def close(self) -> None:
        pass


def stream_stock_allocation(t: Tables, source: str, folders: StreamFolders,
                            files_per_batch: int | None = None) -> DataFrame:
    """Allocate stock to order-line calls in request_id order, however late they arrive.

    The state store keeps each product's accepted calls; no micro-batch reads earlier ones elsewhere.  The newest batch of
    ``production_orders`` holds every shortfall's production order once.
    """
    spark = t.spark
    calls, known, claims, shares = map(folders.output, ("calls", "known", "claims", "shares"))
    products = t["products"].select("product_id", F.lit(True).alias("known_product"), F.col("unit_price").alias("price"),
                                    "units_in_stock")
    stored = t["order_details"].select("order_detail_id", F.lit(True).alias("taken")).distinct()
    about = lambda lines: conform(lines.drop("status", "unit_price").join(products, "product_id", "left").join(
        stored, "order_detail_id", "left"), LINE)
    sink = lambda path: lambda df, batch: write_batch(df, path, batch)

    log = table_stream(spark, source, "requests", files_per_batch).where(F.col("kind") == "add_order_line")
    run_until_caught_up(about(log), folders, sink(calls), name="calls")
    run_until_caught_up(about(calls_of_known_orders(t, source, "add_order_line", files_per_batch)), folders, sink(known), name="known")

    fit = "known_product AND taken IS NULL AND quantity >= 0 AND order_detail_id IS NOT NULL"
    asked = batch_stream(spark, known, LINE).where(fit).groupBy("order_detail_id").agg(
        F.min(F.struct("request_id", F.col("product_id").alias("winner"), "quantity", "units_in_stock")).alias("x"),
        F.count("*").alias("claims"), F.collect_set("product_id").alias("products"))
    # Every product that asked for the line id is told who has it.
    told = asked.select("order_detail_id", "x.*", "claims", F.explode("products").alias("product_id"))
    run_until_caught_up(told, folders, sink(claims), "update", name="claims")
    stock = t["products"].select("product_id", F.col("units_in_stock").alias("own_stock"))
    shared = batch_stream(spark, claims, CLAIM).join(stock, "product_id").withColumn(
        "units_in_stock", F.col("own_stock")).groupBy("product_id").transformWithState(StockLedger(), SHARE, "Update", "None")
    run_until_caught_up(shared, folders, sink(shares), "update", name="shares", keyed=True)

    heard = read_batches(spark, calls, LINE).drop("batch").dropDuplicates(["request_id"])
    exists = read_batches(spark, known, LINE).select("request_id", F.lit(True).alias("exists")).distinct()
    winners = latest_per_key(read_batches(spark, claims, CLAIM), ["order_detail_id"]).select(
        "order_detail_id", F.col("request_id").alias("first")).distinct()
    rows = heard.join(exists, "request_id", "left").join(winners, "order_detail_id", "left")
    reason = first_reason((F.col("known_product").isNull(), "unknown_product"), (F.col("exists").isNull(), "unknown_order"),
                          (F.col("quantity").isNull() | (F.col("quantity") < 0), "bad_quantity"),
                          (F.col("order_detail_id").isNull(), "missing_parameter"),
                          (F.col("taken").isNotNull() | (F.col("first") != F.col("request_id")), "duplicate_key"))
    rows = rows.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    newest = latest_per_key(read_batches(spark, shares, SHARE), ["request_id"])
    accepted = rows.where("accepted").join(newest, "request_id")
    report = accepted.withColumn("unit_price", F.col("price")).unionByName(
        rows.where("NOT accepted"), allowMissingColumns=True).withColumn(
        "error_code", F.when(F.col("reason") == "unknown_product", F.lit(50001)))
    last = read_batches(spark, calls, LINE).agg(F.max("batch")).first()[0]
    base_key = procedures._max_key(t["production_orders"], "production_order_id")
    write_batch(accepted.where("shortfall > 0").select(
        (F.lit(base_key) + F.col("request_id")).alias("production_order_id"), "order_detail_id",
        F.col("issued_at").alias("order_date"), "product_id", F.col("shortfall").alias("quantity"),
        F.lit(labels.PRODUCTION_PLANNED).alias("status")), folders.output("production_orders"), -1 if last is None else last)
    return conform(report, procedures.LINE_COLUMNS)


# Status per order -------------------------------------------------------------------------------

KNOWN_STATUS = ("order_id bigint, request_id bigint, status string, issued_at timestamp_ntz, since bigint, first_status string")
STATUS = "request_id bigint, order_id bigint, old_status string, new_status string, issued_at timestamp_ntz"


class StatusLedger(StatefulProcessor):
    """Compares each status call of an order with the one before it, and tells only what it hasn't told yet.

    Once an order has had no calls for ``quiet_ms``, only its last status is kept; calls that come later than
    that for an earlier place no longer count.
    """

    def __init__(self, quiet_ms: int | None):
        self.quiet_ms = quiet_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.order = handle.getValueState("order", (
            "since bigint, first string, short boolean, ids array<bigint>, statuses array<string>, times array<timestamp_ntz>, told array<string>"))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        state = self.order.get()
        since, first, short = state[:3] if state else (None, None, False)
        calls = {i: [status, time, told] for i, status, time, told in zip(*state[3:])} if state else {}
        for row in rows:
            if since is None or row.since < since and not short:
                since, first = row.since, row.first_status
            if row.request_id > since and row.request_id not in calls:
                calls[row.request_id] = [row.status, row.issued_at, None]
        old = first
        for i in sorted(calls):
            status, time, told = calls[i]
            if told != old and (told is not None or status != old):
                yield Row(request_id=i, order_id=key[0], old_status=old, new_status=status, issued_at=time)
                calls[i][2] = old
            old = status
        self._keep(since, first, short, calls)
        if self.quiet_ms:
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.quiet_ms)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        state = self.order.get()
        if state and state[3]:
            last = max(range(len(state[3])), key=state[3].__getitem__)
            self._keep(state[3][last], state[4][last], True, {})
        return iter(())

    def _keep(self, since: int, first: str, short: bool, calls: dict[int, list]) -> None:
        self.order.update((since, first, short, list(calls), *([c[k] for c in calls.values()] for k in range(3))))

    def close(self) -> None:
        pass


def stream_status_changes(t: Tables, source: str, folders: StreamFolders, files_per_batch: int | None = None,
                          quiet_ms: int | None = None) -> DataFrame:
    """One row per real status transition, with late calls taking their place by request_id.

    The state store keeps each order's calls, or with ``quiet_ms`` only its last status once it has been quiet for so long.
    """
    calls = calls_of_known_orders(t, source, "update_order_status", files_per_batch).where("status IS NOT NULL").select(
        "order_id", "request_id", "status", "issued_at", "since", "first_status")
    path = folders.output("known")
    run_until_caught_up(calls, folders, lambda df, batch: write_batch(df, path, batch), name="known")
    told = batch_stream(t.spark, path, KNOWN_STATUS).groupBy("order_id").transformWithState(
        StatusLedger(quiet_ms), STATUS, "Update", "ProcessingTime" if quiet_ms else "None")
    changes = folders.output("changes")
    run_until_caught_up(told, folders, lambda df, batch: write_batch(df, changes, batch), "update", name="changes", keyed=True)
    # A call that a late one before it made pointless was told again with both statuses equal.
    now = latest_per_key(read_batches(t.spark, changes, STATUS), ["request_id"]).where("old_status <> new_status")
    return conform(now.withColumn("changed_at", F.date_format("issued_at", "yyyy-MM-dd HH:mm:ss")), triggers.CHANGE_COLUMNS)
