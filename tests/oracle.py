"""Helpers that compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "ripplekit" / "plans"


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str, prelude: list[str] = ()) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    for name in prelude:
        con.execute((SQL_DIR / f"{name}.sql").read_text())
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, "nan") if isinstance(v, float) and math.isnan(v)
                 else (2, str(round(v, 3))) if isinstance(v, float) else (3, str(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(s_rows, d_rows, rel: float = 1e-9):
    a = sorted((tuple(_canon_value(v) for v in r) for r in s_rows), key=_key)
    b = sorted((tuple(_canon_value(v) for v in r) for r in d_rows), key=_key)
    if len(a) != len(b):
        sa, sb = set(a), set(b)
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; only in result {list(sa - sb)[:5]}; "
                             f"only expected {list(sb - sa)[:5]}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            raise AssertionError(f"row differs: {x} vs expected {y}")


def assert_same(df, sql: str, folder: str, prelude: list[str] = (), rel: float = 1e-9):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, folder, prelude)
    assert s_cols == d_cols, (s_cols, d_cols)
    compare(s_rows, d_rows, rel)
