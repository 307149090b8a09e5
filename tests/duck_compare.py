"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["vehicle_readings", "minute_rollup", "chunk_files", "compaction_log", "managed_tables",
          "compaction_inputs", "vehicle_registry", "depots"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, ordered_by: str | None = None,
                rel: float = 1e-9):
    """Same columns and same multiset of rows; if ``ordered_by`` is given the
    Spark rows must also come out sorted on that column, descending if its name follows a "-"."""
    got_pd = spark_df.toPandas()
    assert list(got_pd.columns) == list(expected.columns), (list(got_pd.columns),
                                                            list(expected.columns))
    got, exp = rows(got_pd), rows(expected)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    if ordered_by:
        at = list(got_pd.columns).index(ordered_by.removeprefix("-"))
        keys = [_key((r[at],)) for r in got]
        assert keys == sorted(keys, reverse=ordered_by.startswith("-")), "rows out of order"
    got_s, exp_s = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got_s, exp_s):
        assert len(g) == len(e) and all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
