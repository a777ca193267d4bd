"""Small billing tables built by tests, written as Parquet to a folder.

All names, ids and bodies in these tables are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from voltledger.sources.schemas import SCHEMAS

D = Decimal


def write_tables(spark, folder: str, **tables: list[dict]) -> str:
    """Writes each named table (missing ones empty); omitted columns are null."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        cols = schema.fieldNames()
        data = [tuple(r.get(c) for c in cols) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def tariff(id, code, price, fee, pct="0", country="ES", active=True):
    return {"id": id, "code": code, "description": code, "price_per_kwh": None if price is None else D(price),
            "fixed_monthly": None if fee is None else D(fee), "country": country, "active": active,
            "discount_percentage": None if pct is None else D(pct)}


def holder(id, country, name=None, fiscal_id=None):
    return {"id": id, "fiscal_id": fiscal_id or f"NIF{id:09d}", "full_name": name or f"Holder {id}",
            "email": None, "country": country, "created_at": dt.datetime(2025, 1, 1)}


def contract(id, client_id, tariff_id, status="active", **extra):
    row = {"id": id, "client_id": client_id, "tariff_id": tariff_id, "cups": f"ES{id:018d}XX",
           "start_date": dt.date(2024, 1, 1), "end_date": None, "status": status,
           "created_at": dt.datetime(2025, 1, 1)}
    row.update(extra)
    return row


def reading(id, contract_id, day, kwh, source="smart_meter", created_at=None):
    return {"id": id, "contract_id": contract_id, "reading_date": day,
            "kwh_consumed": None if kwh is None else D(kwh), "source": source,
            "created_at": created_at or dt.datetime(2026, 3, 1)}


def invoice(id, contract_id, period, status="draft", amount="25.00", created_at=None):
    return {"id": id, "contract_id": contract_id, "billing_period": period, "total_kwh": D("100.000"),
            "total_amount": D(amount), "status": status, "issued_at": None,
            "created_at": created_at or dt.datetime(2026, 3, 1)}


def request(request_id, contract_id, period, at=None):
    return {"request_id": request_id, "contract_id": contract_id, "billing_period": period,
            "requested_at": at or dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)}


def spot(month, price):
    body = "<html>down</html>" if price is None else f'{{"month": "{month}", "avg_price": {price}}}'
    return {"month": month, "fetched_at": dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc), "body": body}
