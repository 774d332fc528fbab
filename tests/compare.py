"""Comparing a Spark result with reference SQL evaluated by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "epi_cases",
    "epi_vaccinations",
    "tracks",
    "videos",
    "word_valence",
    "bookings",
    "tickets",
    "flights",
    "ticket_flights",
    "boarding_passes",
    "aircraft_models",
    "seats",
)
JOURNEY_TABLES = ("journey_flights", "journey_legs")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES + JOURNEY_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(_norm(v))), _norm(v) if v is not None else 0) for v in row)


def _rounded(row, digits=6):
    out = []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            v = round(v, digits)
        out.append(v)
    return tuple(out)


def assert_same_rows(spark_rows, spark_cols, ref_rows, ref_cols, *, rel=1e-6, ordered_by=None):
    assert list(spark_cols) == list(ref_cols), (spark_cols, ref_cols)
    assert len(spark_rows) == len(ref_rows), (len(spark_rows), len(ref_rows))
    left = sorted((tuple(r) for r in spark_rows), key=lambda r: _sort_key(_rounded(r)))
    right = sorted((tuple(r) for r in ref_rows), key=lambda r: _sort_key(_rounded(r)))
    for a, b in zip(left, right):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
    if ordered_by is not None:
        keys = [ordered_by(r) for r in spark_rows]
        assert keys == sorted(keys), "rows are not in the required order"


def assert_matches_sql(df, folder: str, sql: str, *, rel=1e-6, ordered_by=None):
    rows = [tuple(r) for r in df.collect()]
    ref_cols, ref_rows = duckdb_rows(folder, sql)
    assert_same_rows(rows, df.columns, ref_rows, ref_cols, rel=rel, ordered_by=ordered_by)
