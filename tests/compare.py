"""Row-set comparison of a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("traffic_stops", "crime_reports", "crime_sheet_cells")


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), (round(x, 6) if isinstance(x, float) and math.isfinite(x) else x)
                  if x is not None else 0) for x in row)


def duck(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.sql(sql)


def assert_same(df, sql: str, data_dir: str) -> None:
    cols = df.columns
    rel = duck(sql, data_dir)
    idx = [rel.columns.index(c) for c in cols]
    want = sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)
    got = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)}"
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert x == y or abs(x - y) <= 1e-9 + 1e-7 * abs(y), f"{a} != {b}"
            else:
                assert x == y, f"{a} != {b}"
