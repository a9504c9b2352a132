"""Compare a Spark result with a DuckDB query over the same tables."""

import datetime
import math

import duckdb

from tests.conftest import TABLES


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [dict(zip([d[0] for d in con.description], r))
            for r in con.execute(sql).fetchall()]


def _naive_utc(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b, tol):
    a, b = _naive_utc(a), _naive_utc(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(df, data_dir, sql, key, tol=1e-9):
    got = [r.asDict(recursive=True) for r in df.collect()]
    want = duck(data_dir, sql)
    assert len(got) == len(want), (len(got), len(want))
    cols = df.columns
    kf = lambda r: tuple(r[k] for k in key)
    got.sort(key=kf)
    want.sort(key=kf)
    bad = []
    for g, w in zip(got, want):
        for c in cols:
            if not _close(g[c], w[c], tol):
                bad.append((c, g, w))
                break
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
