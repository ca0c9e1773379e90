"""Each report against an independent DuckDB statement of what it returns (sf0.01)."""

from __future__ import annotations

import pytest

from joinery.operators import customers, inventory, orders, periods, production
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = {
    "customer_directory": (customers.customer_directory, customers.CUSTOMER_DIRECTORY_SQL),
    "customers_all": (customers.customers_all, customers.CUSTOMERS_ALL_SQL),
    "customer_order_history": (orders.customer_order_history, orders.CUSTOMER_ORDER_HISTORY_SQL),
    "pending_orders": (orders.pending_orders, orders.PENDING_ORDERS_SQL),
    "order_lines": (orders.order_lines, orders.ORDER_LINES_SQL),
    "order_line_revenue": (orders.order_line_revenue, orders.ORDER_LINE_REVENUE_SQL),
    "order_balances": (orders.order_balances, orders.ORDER_BALANCES_SQL),
    "payment_summary": (orders.payment_summary, orders.PAYMENT_SUMMARY_SQL),
    "orders_report": (orders.orders_report, orders.ORDERS_REPORT_SQL),
    "discount_amounts": (orders.discount_amounts, orders.DISCOUNT_AMOUNTS_SQL),
    "order_totals": (orders.order_totals, orders.ORDER_TOTALS_SQL),
    "price_mismatches": (orders.price_mismatches, orders.PRICE_MISMATCHES_SQL),
    "last_payment_dates": (orders.last_payment_dates, orders.LAST_PAYMENT_DATES_SQL),
    "customer_balances": (orders.customer_balances, orders.CUSTOMER_BALANCES_SQL),
    "late_collections": (orders.late_collections, orders.LATE_COLLECTIONS_SQL),
    "top_customers_by_revenue": (orders.top_customers_by_revenue,
                                 orders.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "cash_receipts_by_period": (orders.cash_receipts_by_period, orders.CASH_RECEIPTS_BY_PERIOD_SQL),
    "paid_status_mismatches": (orders.paid_status_mismatches, orders.PAID_STATUS_MISMATCHES_SQL),
    "collection_performance_by_period": (orders.collection_performance_by_period,
                                         orders.COLLECTION_PERFORMANCE_BY_PERIOD_SQL),
    "customer_payment_discipline": (orders.customer_payment_discipline,
                                    orders.CUSTOMER_PAYMENT_DISCIPLINE_SQL),
    "available_products": (inventory.available_products, inventory.AVAILABLE_PRODUCTS_SQL),
    "inventory_status": (inventory.inventory_status, inventory.INVENTORY_STATUS_SQL),
    "stock_balance": (inventory.stock_balance, inventory.STOCK_BALANCE_SQL),
    "stock_after_plan": (inventory.stock_after_plan, inventory.STOCK_AFTER_PLAN_SQL),
    "stock_shortages": (inventory.stock_shortages, inventory.STOCK_SHORTAGES_SQL),
    "product_costs": (inventory.product_costs, inventory.PRODUCT_COSTS_SQL),
    "product_groups": (inventory.product_groups, inventory.PRODUCT_GROUPS_SQL),
    "product_availability": (inventory.product_availability, inventory.PRODUCT_AVAILABILITY_SQL),
    "line_price_drift": (inventory.line_price_drift, inventory.LINE_PRICE_DRIFT_SQL),
    "production_schedule": (production.production_schedule, production.PRODUCTION_SCHEDULE_SQL),
    "production_estimates": (production.production_estimates,
                             production.PRODUCTION_ESTIMATES_SQL),
    "production_progress": (production.production_progress, production.PRODUCTION_PROGRESS_SQL),
    "production_days": (production.production_days, production.PRODUCTION_DAYS_SQL),
    "production_lead_times": (production.production_lead_times,
                              production.PRODUCTION_LEAD_TIMES_SQL),
    "production_run_mismatches": (production.production_run_mismatches,
                                  production.PRODUCTION_RUN_MISMATCHES_SQL),
    "material_requirements": (production.material_requirements,
                              production.MATERIAL_REQUIREMENTS_SQL),
    "sales_by_period": (periods.sales_by_period, periods.SALES_BY_PERIOD_SQL),
    "production_cost_by_period": (periods.production_cost_by_period,
                                  periods.PRODUCTION_COST_BY_PERIOD_SQL),
    "planned_production_by_period": (periods.planned_production_by_period,
                                     periods.PLANNED_PRODUCTION_BY_PERIOD_SQL),
    "gross_margin_by_period": (periods.gross_margin_by_period, periods.GROSS_MARGIN_BY_PERIOD_SQL),
}


# Reports whose sort keys do not identify a row: only the key sequence is compared in order.
SORT_KEYS = {"production_schedule": (0, 1)}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(name, tables, duck):
    fn, sql = CASES[name]
    ordered = "ORDER BY" in sql.split("FROM")[-1]
    assert_same_rows(rows_of(fn(tables)), duck_rows(duck, sql), ordered=ordered,
                     order_columns=SORT_KEYS.get(name))
