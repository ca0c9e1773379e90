"""Corrections of stored rows, carried through to everything that follows from them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from joinery.functions.frames import cut
from joinery.operators import changes
from joinery.sources.store import Store


def correct(store: Store, name: str, lines: DataFrame, output: DataFrame) -> DataFrame:
    """Correct order lines and production output, with the order prices, stock and production orders that follow.

    ``lines`` and ``output`` are feeds for ``order_details`` and ``production_details`` (see
    :mod:`joinery.operators.changes`).  All tables change in one commit, and only in the buckets concerned.  What was
    done under a ``name`` is done once.  Returns one row per order price, stock and production status that it changed.
    """
    if not store.applied(name):
        t = store.tables()
        feeds = {"order_details": cut(lines), "production_details": cut(output)}
        store.apply(name, feeds | {"customer_orders": changes.reprice(t, feeds["order_details"]),
                                   **changes.receive(t, feeds["production_details"])})
    return changes.value_changes({table: store.feed(name, table) for table in (
        "customer_orders", "products", "production_orders")})
