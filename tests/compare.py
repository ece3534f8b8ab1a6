"""Order-insensitive comparison of a Spark result with DuckDB SQL stating the same result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["txn_messages", "txn_features", "score_requests", "prediction_log", "fraud_reports"]


def connect(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = connect(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def cell(v, places: int = 6):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return f"{round(v, places) + 0.0:.{places}f}"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return str([cell(x, places) for x in v])
    return str(v)


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, tuple):
        return list(v)
    return v


def normalise(rows, places: int = 4) -> list[tuple]:
    """Rows sorted by a coarse text key; values kept for tolerant comparison."""
    keyed = [(tuple(cell(x, places) for x in r), tuple(_plain(x) for x in r)) for r in rows]
    keyed.sort(key=lambda kv: kv[0])
    return [v for _, v in keyed]


def close(a, b, tol: float = 1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return normalise([tuple(r) for r in df.collect()])


def assert_same(df, sql: str, data_dir: str, tol: float = 1e-9) -> None:
    cols, rows = duck(sql, data_dir)
    assert cols == list(df.columns), (cols, df.columns)
    got = spark_rows(df)
    want = normalise(rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(close(x, y, tol) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
