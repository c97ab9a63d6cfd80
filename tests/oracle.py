"""Compare a Spark result with an SQL statement of the same result run by DuckDB over the same Parquet files."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["products", "parties", "movements", "movement_lines", "product_prices", "product_photos", "tax_items",
          "fetch_blocks", "price_history", "sync_log", "tax_classes", "ncm_rules", "tax_benefits",
          "replica_movements"]


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float, int)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(df, sql: str, data_dir: str, rel: float = 1e-9, sort_by: list[str] | None = None):
    """Same columns, same rows (as a multiset, numbers compared with a relative tolerance)."""
    cols, expected = duck_rows(sql, data_dir)
    got_rows = df.collect()
    assert list(df.columns) == cols, (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in got_rows]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    if sort_by:
        idx = [cols.index(c) for c in sort_by]
        got.sort(key=lambda r: _key([r[i] for i in idx]))
        exp.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        got.sort(key=_key)
        exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
