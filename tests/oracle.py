"""Comparing a query's rows with the rows DuckDB gives for its SQL statement."""

from __future__ import annotations

import datetime as dt
import importlib
import math
import pkgutil
from collections import Counter
from decimal import Decimal

import duckdb

import saldo.queries
from saldo.sources.schemas import SOURCES


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def canon(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def statements():
    """(module, function name, SQL) for every query with a SQL statement beside it."""
    found = []
    for info in pkgutil.iter_modules(saldo.queries.__path__):
        mod = importlib.import_module(f"saldo.queries.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL"):
                fn = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, fn, None)):
                    found.append((mod, fn, getattr(mod, attr)))
    return sorted(found, key=lambda x: x[1])


def diff(spark_rows, duck):
    a, b = canon(spark_rows), canon(duck)
    return list((a - b).items())[:5], list((b - a).items())[:5]
