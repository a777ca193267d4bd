"""Declared schemas and constraints of the billing tables.

Parquet cannot declare CHECK, UNIQUE or FOREIGN KEY constraints, so they are listed
here and enforced by the jobs in :mod:`voltledger.operators.checks`.
"""

from __future__ import annotations

from pyspark.sql import types as T

KWH = T.DecimalType(12, 3)
UNIT_PRICE = T.DecimalType(10, 6)
MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)
RATE = T.DecimalType(5, 4)
# Sum of kWh as Spark widens it: decimal(12,3) summed is decimal(22,3).
KWH_SUM = T.DecimalType(22, 3)
# Unrounded prices: wide enough for any product of the declared types.
EXACT = T.DecimalType(38, 9)
MONEY_SUM = T.DecimalType(20, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "holders": _schema(
        ("id", T.LongType()), ("fiscal_id", T.StringType()), ("full_name", T.StringType()),
        ("email", T.StringType()), ("country", T.StringType()), ("created_at", T.TimestampNTZType()),
    ),
    "tariffs": _schema(
        ("id", T.LongType()), ("code", T.StringType()), ("description", T.StringType()),
        ("price_per_kwh", UNIT_PRICE), ("fixed_monthly", MONEY), ("country", T.StringType()),
        ("active", T.BooleanType()), ("discount_percentage", PERCENT),
    ),
    "contracts": _schema(
        ("id", T.LongType()), ("client_id", T.LongType()), ("tariff_id", T.LongType()),
        ("cups", T.StringType()), ("start_date", T.DateType()), ("end_date", T.DateType()),
        ("status", T.StringType()), ("created_at", T.TimestampNTZType()), ("street", T.StringType()),
        ("city", T.StringType()), ("postal_code", T.StringType()), ("estimated_annual_kwh", KWH),
    ),
    "meter_readings": _schema(
        ("id", T.LongType()), ("contract_id", T.LongType()), ("reading_date", T.DateType()),
        ("kwh_consumed", KWH), ("source", T.StringType()), ("created_at", T.TimestampNTZType()),
    ),
    "invoices": _schema(
        ("id", T.LongType()), ("contract_id", T.LongType()), ("billing_period", T.StringType()),
        ("total_kwh", KWH), ("total_amount", MONEY), ("status", T.StringType()),
        ("issued_at", T.TimestampNTZType()), ("created_at", T.TimestampNTZType()),
    ),
    "payments": _schema(
        ("id", T.LongType()), ("invoice_id", T.LongType()), ("paid_at", T.TimestampNTZType()), ("amount", MONEY),
        ("method", T.StringType()),
    ),
    "invoice_requests": _schema(
        ("request_id", T.LongType()), ("contract_id", T.LongType()),
        ("billing_period", T.StringType()), ("requested_at", T.TimestampType()),
    ),
    "spot_quotes": _schema(
        ("month", T.StringType()), ("fetched_at", T.TimestampType()), ("body", T.StringType()),
    ),
    "sync_requests": _schema(
        ("request_id", T.LongType()), ("requested_at", T.TimestampType()), ("body", T.StringType()),
    ),
    "sync_responses": _schema(
        ("request_id", T.LongType()), ("attempt", T.IntegerType()), ("response_status", T.IntegerType()),
        ("body", T.StringType()), ("error", T.StringType()),
    ),
    "sync_log": _schema(
        ("id", T.LongType()), ("contract_id", T.LongType()), ("request_id", T.LongType()),
        ("version", T.IntegerType()), ("status", T.StringType()), ("erse_external_id", T.StringType()),
        ("response_status", T.IntegerType()), ("response_payload", T.StringType()),
        ("created_at", T.TimestampType()), ("updated_at", T.TimestampType()),
    ),
}

# The six tables of the billing database proper (the others are inputs to jobs).
BILLING_TABLES = ("holders", "tariffs", "contracts", "meter_readings", "invoices", "sync_log")

# Columns that must hold a value.
REQUIRED: dict[str, tuple[str, ...]] = {
    "holders": ("fiscal_id", "full_name", "country"),
    "tariffs": ("code", "price_per_kwh", "fixed_monthly", "country", "active"),
    "contracts": ("client_id", "tariff_id", "cups", "start_date", "status"),
    "meter_readings": ("contract_id", "reading_date", "kwh_consumed", "source"),
    "invoices": ("contract_id", "billing_period", "status"),
    "sync_log": ("contract_id", "status", "created_at", "updated_at"),
}

# Allowed values, compared exactly; a null passes, as in a SQL CHECK.
CONTRACT_STATUSES = ("active", "cancelled", "pending")
READING_SOURCES = ("smart_meter", "manual", "estimate")
INVOICE_STATUSES = ("draft", "issued", "paid", "overdue")
SYNC_STATUSES = ("pending", "success", "failed")
DOMAINS: dict[str, dict[str, tuple[str, ...]]] = {
    "contracts": {"status": CONTRACT_STATUSES},
    "meter_readings": {"source": READING_SOURCES},
    "invoices": {"status": INVOICE_STATUSES},
    "sync_log": {"status": SYNC_STATUSES},
}

# Unique keys; a tuple of several columns is a composite key.
UNIQUE: dict[str, tuple[tuple[str, ...], ...]] = {
    "holders": (("id",), ("fiscal_id",)),
    "tariffs": (("id",), ("code",)),
    "contracts": (("id",),),
    "meter_readings": (("id",),),
    "invoices": (("id",), ("contract_id", "billing_period")),
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("contracts", "client_id", "holders", "id"),
    ("contracts", "tariff_id", "tariffs", "id"),
    ("meter_readings", "contract_id", "contracts", "id"),
    ("invoices", "contract_id", "contracts", "id"),
    ("sync_log", "contract_id", "contracts", "id"),
)

# Maximum string lengths in characters, as the billing database declares them.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "holders": {"fiscal_id": 20, "full_name": 200, "email": 150, "country": 2},
    "tariffs": {"code": 20, "description": 200, "country": 2},
    "contracts": {"cups": 25, "status": 20},
    "meter_readings": {"source": 20},
    "invoices": {"billing_period": 7, "status": 20},
    "sync_log": {"status": 20, "erse_external_id": 50},
}
