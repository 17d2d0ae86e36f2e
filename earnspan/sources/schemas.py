"""Explicit schemas for all source tables. Schemas are never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns of the five billing exports, in file order. The first is the expected primary key.
COLUMNS = {
    "invoices": (
        "invoice_id",
        "customer_id",
        "subscription_id",
        "product_id",
        "invoice_date",
        "billing_start_date",
        "billing_end_date",
        "amount_usd",
    ),
    "subscriptions": (
        "subscription_id",
        "subscription_type",
        "school_id",
        "billing_method",
        "status",
        "start_date",
        "billed_until_date",
    ),
    "customers": ("customer_id", "company_name", "country", "default_billing_method"),
    "schools": ("school_id", "school_name", "use_case"),
    "products": ("product_id", "product_name", "billing_frequency"),
}

BILLING_TABLES = tuple(COLUMNS)
INVOICE_COLUMNS = COLUMNS["invoices"]
PRIMARY_KEY = {table: columns[0] for table, columns in COLUMNS.items()}


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


SCHEMAS = {
    **{
        table: StructType(_string_fields(*columns))
        for table, columns in COLUMNS.items()
    },
    "invoice_changes": StructType(
        [
            StructField("change_id", LongType()),
            StructField("changed_at", TimestampNTZType()),
            StructField("received_at", TimestampNTZType()),
            *_string_fields("change_type", *INVOICE_COLUMNS),
        ]
    ),
    "invoice_csv_lines": StructType(
        [
            *_string_fields("file_name"),
            StructField("line_no", LongType()),
            *_string_fields("line"),
        ]
    ),
}
