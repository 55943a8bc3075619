"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        if f == 0:
            return 0.0
        mag = math.floor(math.log10(abs(f)))
        return round(f, max(0, places - 1 - mag)) if mag < places else round(f)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def _plain(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def normalise(rows, places: int = 9) -> list[tuple]:
    """Rows with plain values, sorted by a rounded form so near-equal floats line up."""
    plain = [tuple(_plain(v) for v in r) for r in rows]
    return sorted(plain, key=lambda r: repr(tuple(_norm(v, 5) for v in r)))


def assert_same_rows(df, tables_dir: str, sql: str, places: int = 9) -> None:
    """Same column names and the same multiset of rows (floats to a relative 10^-places)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalise([tuple(r) for r in df.collect()], places)
    want = normalise(expected, places)
    assert len(got) == len(want), (len(got), len(want))
    rel = 10.0 ** (-places)
    mismatches = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not mismatches, mismatches[:5]
