"""Helpers to compare Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from quotelake.schemas import TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, Decimal):
        return ("num", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("flt", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return ("val", v)


def _key(row):
    return tuple(repr(x) if x[0] == "flt" else repr(x) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _round_floats(row, digits=9):
    out = []
    for x in row:
        if x[0] == "flt" and x[1] is not None and math.isfinite(x[1]):
            out.append(("flt", float(f"{x[1]:.{digits}g}")))
        else:
            out.append(x)
    return tuple(out)


def same_bag(left: list[tuple], right: list[tuple], digits: int = 9) -> tuple[bool, str]:
    """Multiset equality, floats compared to ``digits`` significant digits."""
    a = sorted((_round_floats(r, digits) for r in left), key=repr)
    b = sorted((_round_floats(r, digits) for r in right), key=repr)
    if a == b:
        return True, ""
    only_a = [r for r in a if r not in b][:5]
    only_b = [r for r in b if r not in a][:5]
    return False, f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
