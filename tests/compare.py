"""Helpers that compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["observations", "station_list", "metar_feed", "feed_batches", "query_points"]


def duck(base_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _same(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, con, sql: str, key: list[str], abs_tol: float = 1e-6):
    """Spark result equals the SQL result: same keys, same columns, values within tolerance."""
    cols, rows = sql_rows(con, sql)
    got = [r.asDict() for r in spark_df.collect()]
    want = [dict(zip(cols, r)) for r in rows]
    missing_cols = [c for c in spark_df.columns if c not in cols]
    assert not missing_cols, f"columns not in the SQL result: {missing_cols}"

    def kf(d):
        return tuple(_norm(d[k]) for k in key)

    g = {kf(d): d for d in got}
    w = {kf(d): d for d in want}
    assert len(g) == len(got), "duplicate keys in result"
    assert len(w) == len(want), "duplicate keys in the SQL result"
    only_g = set(g) - set(w)
    only_w = set(w) - set(g)
    assert not only_g and not only_w, (
        f"{len(only_g)} keys only in result, e.g. {sorted(map(str, only_g))[:3]}; "
        f"{len(only_w)} only in the SQL result, e.g. {sorted(map(str, only_w))[:3]}"
    )
    bad = []
    for k, row in g.items():
        ref = w[k]
        for c in spark_df.columns:
            if not _same(row[c], ref[c], abs_tol=abs_tol):
                bad.append((k, c, row[c], ref[c]))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"
    return len(got)
