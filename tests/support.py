"""Comparison of a job's result with the DuckDB SQL stating its result."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal
from pathlib import Path

import duckdb

PACKAGE = Path(__file__).resolve().parent.parent / "voltledger"
TABLES = ("holders", "tariffs", "contracts", "meter_readings", "invoices", "payments", "invoice_requests", "spot_quotes",
          "sync_requests", "sync_responses", "sync_log")
JSON_COLUMNS = {"payload", "response_payload"}


def result_sql(name: str) -> str:
    [path] = list(PACKAGE.rglob(f"{name}.sql"))
    return path.read_text()


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, column: str):
    if value is None:
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            return ("json", json.dumps(json.loads(value, parse_float=Decimal, parse_int=Decimal), sort_keys=True,
                                       default=lambda d: str(d.normalize())))
        except ValueError:
            return ("text", value)
    if isinstance(value, float):
        return float(f"{value:.10g}") if math.isfinite(value) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value.normalize()
    return value


def normalised(cols: list[str], rows: list[tuple]) -> list[tuple]:
    return [tuple(_norm(v, c) for v, c in zip(r, cols)) for r in rows]


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def compare(df, tables_dir: str, name: str, ordered: bool = False) -> None:
    """The job's rows equal the rows of its result SQL (as multisets, or in order)."""
    cols, expected = duck_rows(tables_dir, result_sql(name))
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    got = normalised(df.columns, [tuple(r) for r in df.collect()])
    exp = normalised(cols, expected)
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    if got != exp:
        missing = [r for r in exp if r not in set(got)][:5]
        extra = [r for r in got if r not in set(exp)][:5]
        raise AssertionError(f"{name}: {len(got)} rows vs {len(exp)} expected\n missing {missing}\n extra {extra}")
