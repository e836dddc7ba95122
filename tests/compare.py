"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_equal(spark_df, con, sql: str) -> tuple[bool, str]:
    cols = spark_df.columns
    rel = con.sql(sql)
    use = [c for c in cols if c in rel.columns]
    assert use, "no shared columns"
    got = sorted((tuple(norm(r[c]) for c in use) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(norm(x) for x in r) for r in rel.select(*[f'"{c}"' for c in use]).fetchall()),
                  key=_key)
    if got == want:
        return True, ""
    only_got = [r for r in got if r not in set(want)][:3]
    only_want = [r for r in want if r not in set(got)][:3]
    return False, f"{len(got)} vs {len(want)} rows; spark only {only_got}; sql only {only_want}"
