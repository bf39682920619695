"""Running reference SQL in DuckDB over the same Parquet tables, and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["posts", "landings", "lexicon", "lexicon_full", "modifiers", "stopwords"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _split(row):
    """Exact part (floats blanked) and the floats of a row, compared with a tolerance."""
    exact = tuple(None if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _rows(rows) -> dict:
    out: dict = {}
    for r in rows:
        exact, floats = _split(tuple(_norm(v) for v in r))
        out.setdefault(exact, []).append(floats)
    return out


def rows_of_spark(df, columns) -> dict:
    return _rows(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


def rows_of_duck(con, sql: str, columns) -> dict:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return _rows(tuple(row[i] for i in idx) for row in res.fetchall())


def _close(a: tuple, b: tuple) -> bool:
    return all(
        (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b)
    )


def assert_same(df, con, sql: str, columns=None) -> None:
    columns = columns or df.columns
    got = rows_of_spark(df, columns)
    exp = rows_of_duck(con, sql, columns)
    missing = [k for k in exp if k not in got]
    extra = [k for k in got if k not in exp]
    assert not missing and not extra, f"missing {missing[:3]} extra {extra[:3]}"
    for k in exp:
        a, b = sorted(got[k]), sorted(exp[k])
        assert len(a) == len(b), f"{k}: {len(a)} rows against {len(b)}"
        assert all(_close(x, y) for x, y in zip(a, b)), f"{k}: {a[:3]} against {b[:3]}"
