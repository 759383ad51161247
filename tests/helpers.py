"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).normalize()))
    if isinstance(v, float):
        return ("num", str(decimal.Decimal(repr(v)).normalize()))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v))
    if isinstance(v, dict):
        return ("struct", tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("struct", tuple(_norm(x) for x in v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("v", v)


def norm_rows(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def duck_rows(data_dir: str, sql: str, tables) -> list:
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


ALL_TABLES = ("sup", "store", "inv", "rcv1", "rcv2", "retst1", "retst2", "till_journal", "attachments",
              "image_files", "res_partner", "stock_location")
