"""Compare a DataFrame with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["ndt_raw", "cf_raw", "telemetry_store", "gazetteer_cities", "gazetteer_regions",
          "airport_codes", "asn_pages", "ndt_server_snapshot", "cf_server_snapshot",
          "ingest_ledger"]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() + 0
    if isinstance(v, float):
        f = v
        if math.isnan(f):
            return "NaN"
        r = round(f, 4)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return decimal.Decimal(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _close(a, b, tol=2e-4) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x == y:
            continue
        if isinstance(x, float) and isinstance(y, float) and abs(x - y) <= tol * max(1, abs(x)):
            continue
        return False
    return True


def diff(spark_rows, duck: list[tuple]) -> tuple[list, list]:
    """(rows only in Spark, rows only in DuckDB), with tolerance for doubles only."""
    a, b = normalize(spark_rows), normalize(duck)
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    left = []
    for r in only_a:
        hit = next((i for i, s in enumerate(only_b) if _close(r, s)), None)
        if hit is None:
            left.append(r)
        else:
            only_b.pop(hit)
    return left, only_b
