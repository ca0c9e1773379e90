"""Declared schemas, keys, references and column rules of the stored tables.

Keys, quantities and tax numbers are 64-bit; money is exact decimal; event times are timestamps
without a zone.  Everything that checks or loads tables is driven by the metadata here.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

TABLE_DDL = {
    "customers": "customer_id BIGINT, type INT, address STRING, city STRING, postal_code STRING",
    "individual_customers": "customer_id BIGINT, firstname STRING, lastname STRING, email STRING",
    "company_customers": "customer_id BIGINT, name STRING, nip BIGINT, email STRING",
    "products": (
        "product_id BIGINT, name STRING, production_cost DECIMAL(10,2), units_per_day BIGINT, "
        "unit_price DECIMAL(10,2), units_in_stock BIGINT"
    ),
    "products_details": (
        "product_id BIGINT, component_id BIGINT, quantity BIGINT, unit_price DECIMAL(5,2)"
    ),
    "customer_orders": (
        "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, "
        "planed_ready_date TIMESTAMP_NTZ, collect_date TIMESTAMP_NTZ, discount DECIMAL(3,2), "
        "price DECIMAL(12,2), status STRING"
    ),
    "order_details": (
        "order_detail_id BIGINT, order_id BIGINT, product_id BIGINT, quantity BIGINT, "
        "unit_price DECIMAL(10,2), status STRING"
    ),
    "payments": (
        "payment_id BIGINT, order_id BIGINT, price DECIMAL(10,2), payment_date TIMESTAMP_NTZ, "
        "status STRING"
    ),
    "production_orders": (
        "production_order_id BIGINT, order_detail_id BIGINT, order_date TIMESTAMP_NTZ, "
        "product_id BIGINT, quantity BIGINT, status STRING"
    ),
    "production": (
        "production_id BIGINT, product_id BIGINT, production_start DATE, "
        "production_finish DATE, quantity BIGINT, status INT"
    ),
    "production_details": (
        "production_id BIGINT, production_order_id BIGINT, quantity BIGINT, status STRING"
    ),
    "requests": (
        "request_id BIGINT, kind STRING, issued_at TIMESTAMP_NTZ, order_id BIGINT, "
        "customer_id BIGINT, product_id BIGINT, order_detail_id BIGINT, payment_id BIGINT, "
        "production_order_id BIGINT, quantity BIGINT, unit_price DECIMAL(10,2), "
        "amount DECIMAL(10,2), discount DECIMAL(3,2), status STRING, "
        "event_date TIMESTAMP_NTZ, ready_date TIMESTAMP_NTZ"
    ),
}

TABLES = tuple(TABLE_DDL)
DOMAIN_TABLES = tuple(t for t in TABLES if t != "requests")

# Production output recorded while the calls came in: read beside the log, not one of the stored tables.
OUTPUT_LOG = (
    "output_id BIGINT, after_request_id BIGINT, recorded_at TIMESTAMP_NTZ, production_id BIGINT, "
    "production_order_id BIGINT, quantity BIGINT, status STRING"
)

# Primary keys; two tables have composite keys.
PRIMARY_KEYS = {
    "customers": ("customer_id",),
    "individual_customers": ("customer_id",),
    "company_customers": ("customer_id",),
    "products": ("product_id",),
    "products_details": ("product_id", "component_id"),
    "customer_orders": ("order_id",),
    "order_details": ("order_detail_id",),
    "payments": ("payment_id",),
    "production_orders": ("production_order_id",),
    "production": ("production_id",),
    "production_details": ("production_id", "production_order_id"),
}

# The only columns that may be NULL; every other domain column is required.
NULLABLE = {("customer_orders", "collect_date"), ("production_orders", "order_detail_id")}

# Declared text lengths: statuses hold 30 characters, other texts 255.
STATUS_MAX_LENGTH = 30
TEXT_MAX_LENGTH = 255

# References: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("customer_orders", "customer_id", "customers", "customer_id"),
    ("individual_customers", "customer_id", "customers", "customer_id"),
    ("company_customers", "customer_id", "customers", "customer_id"),
    ("order_details", "order_id", "customer_orders", "order_id"),
    ("payments", "order_id", "customer_orders", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("production_orders", "product_id", "products", "product_id"),
    ("production", "product_id", "products", "product_id"),
    ("products_details", "product_id", "products", "product_id"),
    ("production_orders", "order_detail_id", "order_details", "order_detail_id"),
    ("production_details", "production_id", "production", "production_id"),
    ("production_details", "production_order_id", "production_orders", "production_order_id"),
)

# References whose child rows are deleted with their parent; every other reference blocks the
# delete of a parent that still has children.
CASCADING = {
    ("order_details", "order_id"),
    ("order_details", "product_id"),
    ("products_details", "product_id"),
}

# How a blocking child is named when it refuses a delete.
HOLDER_NAMES = {
    "customer_orders": "order", "individual_customers": "person_record",
    "company_customers": "company_record", "payments": "payment",
    "production_orders": "production_order", "production": "production_run",
    "production_details": "production_output", "order_details": "order_line",
    "products_details": "bill_of_materials",
}

# Kinds of calls in the request log and the parameters each one uses.
REQUEST_PARAMETERS = {
    "create_order": ("order_id", "customer_id", "event_date", "ready_date", "discount", "status"),
    "add_order_line": (
        "order_id", "order_detail_id", "product_id", "quantity", "unit_price", "status",
    ),
    "register_payment": ("order_id", "payment_id", "amount", "event_date", "status"),
    "update_order_status": ("order_id", "status"),
    "create_production_order": (
        "production_order_id", "product_id", "quantity", "order_detail_id",
    ),
    "close_production_order": ("production_order_id", "quantity"),
    "decrease_stock": ("product_id", "quantity"),
    "increase_stock": ("product_id", "quantity"),
}
REQUEST_KINDS = tuple(REQUEST_PARAMETERS)

# Parameters that may be left out of a call: defaults apply, or the call still makes sense.
OPTIONAL_PARAMETERS = {
    "create_order": ("discount", "status"),
    "add_order_line": ("unit_price", "status"),
    "register_payment": ("event_date", "status"),
    "update_order_status": ("status",),
    "create_production_order": ("order_detail_id",),
}


_SIMPLE_TYPES = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(), "date": DateType(),
    "timestamp_ntz": TimestampNTZType(), "boolean": BooleanType(), "double": DoubleType(),
}


def column_type(name: str) -> DataType:
    """One of the column types used in this package's declarations."""
    name = name.strip().lower()
    decimal = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if decimal:
        return DecimalType(int(decimal.group(1)), int(decimal.group(2)))
    return _SIMPLE_TYPES[name]


def columns(declaration: str) -> StructType:
    """A StructType from a list such as ``"order_id bigint, price decimal(12,2)"``."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", declaration.strip()):
        name, kind = item.strip().split(None, 1)
        fields.append(StructField(name, column_type(kind)))
    return StructType(fields)


def struct(table: str) -> StructType:
    """The declared schema of a stored table as a StructType."""
    return columns(OUTPUT_LOG if table == "output_records" else TABLE_DDL[table])


def required_columns(table: str) -> list[str]:
    return [f.name for f in struct(table).fields if (table, f.name) not in NULLABLE]


def required_parameters(kind: str) -> list[str]:
    optional = OPTIONAL_PARAMETERS.get(kind, ())
    return [p for p in REQUEST_PARAMETERS[kind] if p not in optional]
