"""Ready-made jobs: each takes a session and the folder holding the stored tables, and returns
the job's result as a DataFrame.

Jobs that change tables write the new versions, the rejected calls and their report under a fresh
folder inside the session's work folder (see :mod:`joinery.session`) and return the report read
back from there, so it is computed once and never mixes with another run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinery.operators import (accounts, analytics, customers, integrity, inventory, orders, periods,
                               procedures, production, readiness, repair, requests, triggers, workstations)
from joinery.operators.procedures import Outcome
from joinery.plans import alternate, backorder, catalog, export, functions, ingest, month_end, strict, whole_orders
from joinery.session import new_output_dir, work_dir
from joinery.sources.sinks import write_table, write_tables
from joinery.sources.store import Store
from joinery.sources.tables import Tables

DELETE_BEFORE = dt.datetime(2021, 4, 1)


def _tables(spark: SparkSession, path: str) -> Tables:
    return Tables.load(spark, path)


def persist_outcome(spark: SparkSession, name: str, outcome: Outcome) -> DataFrame:
    """Write an outcome's report, changed tables and rejections; return the report as written."""
    folder = new_output_dir(spark, name)
    write_table(outcome.report, f"{folder}/report")
    write_tables(outcome.tables, f"{folder}/tables")
    if outcome.rejected is not None:
        write_table(outcome.rejected, f"{folder}/rejected")
    return spark.read.parquet(f"{folder}/report")


def _report(fn):
    def job(spark: SparkSession, path: str) -> DataFrame:
        return fn(_tables(spark, path))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _writing(fn, name: str):
    def job(spark: SparkSession, path: str) -> DataFrame:
        return persist_outcome(spark, name, fn(_tables(spark, path)))
    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


# Loading, catalog and export --------------------------------------------------------------------

def ingest_tables(spark: SparkSession, path: str) -> DataFrame:
    """Typed load of every table with quarantine, written under a fresh folder."""
    return ingest.ingest_tables(spark, path, new_output_dir(spark, "ingest_tables"))


def register_views(spark: SparkSession, path: str) -> DataFrame:
    """Register the tables and report views for SQL and count each one's rows."""
    return catalog.catalog_counts(_tables(spark, path))


def export_period_reports(spark: SparkSession, path: str) -> DataFrame:
    """Publish the three period reports partitioned by year."""
    return export.export_period_reports(_tables(spark, path),
                                        f"{work_dir(spark)}/joinery-reports")


def dedupe_requests(spark: SparkSession, path: str) -> DataFrame:
    """Write the request log with one row per call and return it in call order."""
    folder = new_output_dir(spark, "dedupe_requests")
    write_table(requests.dedupe_requests(_tables(spark, path)), f"{folder}/requests")
    return spark.read.parquet(f"{folder}/requests").orderBy("request_id")


def request_rejections(spark: SparkSession, path: str) -> DataFrame:
    """Screen the log; write passing and rejected calls separately; return the rejections."""
    folder = new_output_dir(spark, "request_rejections")
    screened = requests.screen_requests(_tables(spark, path))
    write_table(screened.filter(F.col("reason").isNull()).drop("reason"), f"{folder}/passing")
    write_table(screened.filter(F.col("reason").isNotNull()), f"{folder}/rejected")
    return spark.read.parquet(f"{folder}/rejected").select("request_id", "kind", "reason")


def integrity_report(spark: SparkSession, path: str) -> DataFrame:
    """Write the detail rows of each check and return the counts computed from them."""
    folder = new_output_dir(spark, "integrity_report")
    details = integrity.integrity_details(_tables(spark, path))
    paths = write_tables(details, folder)
    read = {name: spark.read.parquet(p) for name, p in paths.items()}
    counts = integrity.integrity_counts(read["column_violations"], read["primary_key_violations"],
                                        read["foreign_key_violations"],
                                        read["customer_subtype_violations"])
    write_table(counts, f"{folder}/counts")
    return spark.read.parquet(f"{folder}/counts")


# Views and reports ------------------------------------------------------------------------------

customer_directory = _report(customers.customer_directory)
customers_all = _report(customers.customers_all)
customer_order_history = _report(orders.customer_order_history)
pending_orders = _report(orders.pending_orders)
order_lines = _report(orders.order_lines)
order_line_revenue = _report(orders.order_line_revenue)
order_balances = _report(orders.order_balances)
payment_summary = _report(orders.payment_summary)
orders_report = _report(orders.orders_report)
discount_amounts = _report(orders.discount_amounts)
order_totals = _report(orders.order_totals)
last_payment_dates = _report(orders.last_payment_dates)
customer_balances = _report(orders.customer_balances)
late_collections = _report(orders.late_collections)
top_customers_by_revenue = _report(orders.top_customers_by_revenue)
cash_receipts_by_period = _report(orders.cash_receipts_by_period)
price_mismatches = _report(orders.price_mismatches)
paid_status_mismatches = _report(orders.paid_status_mismatches)
collection_performance_by_period = _report(orders.collection_performance_by_period)
customer_payment_discipline = _report(orders.customer_payment_discipline)
available_products = _report(inventory.available_products)
inventory_status = _report(inventory.inventory_status)
stock_balance = _report(inventory.stock_balance)
stock_after_plan = _report(inventory.stock_after_plan)
stock_shortages = _report(inventory.stock_shortages)
product_costs = _report(inventory.product_costs)
product_groups = _report(inventory.product_groups)
product_availability = _report(inventory.product_availability)
line_price_drift = _report(inventory.line_price_drift)
production_schedule = _report(production.production_schedule)
production_estimates = _report(production.production_estimates)
production_progress = _report(production.production_progress)
production_days = _report(production.production_days)
production_lead_times = _report(production.production_lead_times)
production_run_mismatches = _report(production.production_run_mismatches)
material_requirements = _report(production.material_requirements)
sales_by_period = _report(periods.sales_by_period)
production_cost_by_period = _report(periods.production_cost_by_period)
planned_production_by_period = _report(periods.planned_production_by_period)
gross_margin_by_period = _report(periods.gross_margin_by_period)
column_violations = _report(integrity.column_violations)
primary_key_violations = _report(integrity.primary_key_violations)
foreign_key_violations = _report(integrity.foreign_key_violations)
customer_subtype_violations = _report(integrity.customer_subtype_violations)
duplicate_tax_numbers = _report(integrity.duplicate_tax_numbers)
shared_emails = _report(integrity.shared_emails)
approx_customers_by_period = _report(analytics.approx_customers_by_period)
payment_delay_quantiles = _report(analytics.payment_delay_quantiles)
approx_top_products = _report(analytics.approx_top_products)
order_ready_dates = _report(readiness.order_ready_dates)
production_plan = _report(workstations.production_plan)
register_functions = _report(functions.function_results)
late_order_risk = _report(analytics.late_order_risk)
weekly_demand_forecast = _report(analytics.weekly_demand_forecast)
shortfall_production_orders = _report(triggers.shortfall_production_orders)
stock_check_rejections = _report(triggers.stock_check_rejections)
reprice_orders = _report(triggers.reprice_orders)
order_status_changes = _report(triggers.order_status_changes)

# Bulk operations --------------------------------------------------------------------------------

create_orders = _writing(procedures.create_orders, "create_orders")
create_orders_strict = _writing(
    lambda t: procedures.create_orders(t, procedures.STRICT), "create_orders_strict")
add_order_lines = _writing(procedures.add_order_lines, "add_order_lines")
add_order_lines_strict = _writing(procedures.add_order_lines_strict, "add_order_lines_strict")
update_order_statuses = _writing(procedures.update_order_statuses, "update_order_statuses")
create_production_orders = _writing(procedures.create_production_orders,
                                    "create_production_orders")
create_production_orders_strict = _writing(procedures.create_production_orders_strict,
                                           "create_production_orders_strict")
update_order_statuses_strict = _writing(procedures.update_order_statuses_strict,
                                        "update_order_statuses_strict")
register_payments = _writing(procedures.register_payments, "register_payments")
register_payments_strict = _writing(procedures.register_payments_strict,
                                    "register_payments_strict")
decrease_stock = _writing(procedures.decrease_stock, "decrease_stock")
increase_stock = _writing(procedures.increase_stock, "increase_stock")
close_production_orders = _writing(procedures.close_production_orders, "close_production_orders")
receive_production = _writing(triggers.receive_production, "receive_production")
deduct_completed_orders = _writing(triggers.deduct_completed_orders, "deduct_completed_orders")
mark_paid_orders = _writing(triggers.mark_paid_orders, "mark_paid_orders")
mark_ready_lines = _writing(triggers.mark_ready_lines, "mark_ready_lines")
customer_accounts = _writing(accounts.customer_accounts, "customer_accounts")
repair_references = _writing(repair.repair_references, "repair_references")
delete_dormant_customers = _writing(alternate.delete_dormant_customers, "delete_dormant_customers")
load_alternate_schema = _writing(alternate.load_alternate_schema, "load_alternate_schema")


def cascade_delete(spark: SparkSession, path: str) -> DataFrame:
    """Delete orders placed before 2021-04-01 with their lines, unless payments or production
    orders hold them."""
    t = _tables(spark, path)
    outcome = procedures.cascade_delete(t, procedures.order_roots_before(t, DELETE_BEFORE))
    return persist_outcome(spark, "cascade_delete", outcome)


def place_whole_orders(spark: SparkSession, path: str) -> DataFrame:
    """Take the log's new orders together with their lines, each order whole or not at all."""
    t, folder = _tables(spark, path), new_output_dir(spark, "place_whole_orders")
    store = Store.create(t, f"{folder}/store", ["customer_orders", "order_details"])
    report, rejected = whole_orders.take_orders(store, t, "orders")
    write_table(rejected, f"{folder}/rejected")
    return report


def month_end_run(spark: SparkSession, path: str) -> DataFrame:
    """Close December 2024: repair, apply the month's calls and output, report sales and stock per group."""
    return month_end.month_end_run(_tables(spark, path), f"{work_dir(spark)}/joinery-month-end")


# Streams ----------------------------------------------------------------------------------------

def _stream_job(fn, name: str):
    def job(spark: SparkSession, path: str) -> DataFrame:
        from joinery.streaming.runner import StreamFolders
        return fn(_tables(spark, path), path, StreamFolders.fresh(spark, name))
    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


def _streams():
    from joinery.streaming import streams
    return streams


def _ledgers():
    from joinery.streaming import ledgers
    return ledgers


stream_paid_orders = _stream_job(lambda *a: _streams().stream_paid_orders(*a),
                                 "stream_paid_orders")
stream_production_receipts = _stream_job(lambda *a: _streams().stream_production_receipts(*a),
                                         "stream_production_receipts")
stream_order_balances = _stream_job(lambda *a: _streams().stream_order_balances(*a),
                                    "stream_order_balances")
stream_ingest_requests = _stream_job(lambda *a: _streams().stream_ingest_requests(*a),
                                     "stream_ingest_requests")
stream_stock_allocation = _stream_job(lambda *a: _ledgers().stream_stock_allocation(*a),
                                      "stream_stock_allocation")
stream_status_changes = _stream_job(lambda *a: _ledgers().stream_status_changes(*a),
                                    "stream_status_changes")
stream_sales_by_period = _stream_job(lambda *a: _streams().stream_sales_by_period(*a),
                                     "stream_sales_by_period")


# Replays ----------------------------------------------------------------------------------------

apply_requests_backorder = _writing(backorder.apply_requests_backorder, "apply_requests_backorder")
apply_requests_strict = _writing(strict.apply_requests_strict, "apply_requests_strict")
