"""Comparison helpers: run expected-answer SQL in DuckDB and compare it with a Spark result; read notebook
pages in plain Python."""

from __future__ import annotations

import base64
import binascii
import glob
import json
import math
import os
import urllib.parse

import duckdb
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple, dict)) and not hasattr(v, "__len__") or isinstance(v, str):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_localize(None) if v.tzinfo is not None else v
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        return v.item()
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _same(a, b, tol=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        import datetime as dt

        if isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
            a = a.date() if isinstance(a, dt.datetime) else a
            b = b.date() if isinstance(b, dt.datetime) else b
        return a == b
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None, columns: list[str] | None = None):
    got = spark_rows(spark_df)
    columns = columns or list(got.columns)
    assert list(got.columns) == list(columns), (list(got.columns), columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"expected rows lack {missing}"
    assert len(got) == len(expected), f"{len(got)} rows against {len(expected)} expected"
    rows_a = [tuple(_norm(r[c]) for c in columns) for _, r in got.iterrows()]
    rows_b = [tuple(_norm(r[c]) for c in columns) for _, r in expected[columns].iterrows()]

    def sort_key(row):
        idx = [columns.index(k) for k in (key or columns)]
        return tuple((row[i] is None, str(row[i]) if not isinstance(row[i], (int, float)) else row[i]) for i in idx)

    rows_a.sort(key=sort_key)
    rows_b.sort(key=sort_key)
    for ra, rb in zip(rows_a, rows_b):
        for c, x, y in zip(columns, ra, rb):
            assert _same(x, y), f"column {c}: {x!r} != {y!r} in {ra} vs {rb}"


MARKER = "window.nbPayload = '"


def decode(html):
    """(reason, notebook dict) the slow, obvious way."""
    at = html.find(MARKER)
    if at < 0:
        return "no_payload", None
    payload = html[at + len(MARKER):].split("'", 1)[0]
    try:
        raw = base64.b64decode(payload, validate=True)
        text = raw.decode("utf-8")
    except (binascii.Error, UnicodeDecodeError, ValueError):
        return "bad_base64", None
    try:
        return None, json.loads(urllib.parse.unquote(text, errors="strict"))
    except (ValueError, UnicodeDecodeError):
        return "bad_json", None


def pages(folder, table="notebooks"):
    """(id, demo, path, reason, notebook dict) of every exported page."""
    t = pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
    return [(r.notebook_id, r.demo_name, r.path, *decode(r.html)) for r in t.itertuples()]


def valid(folder, table="notebooks"):
    """(id, demo, path, cells) of the pages that can be decoded."""
    for nid, demo, path, reason, doc in pages(folder, table):
        if reason is None:
            yield nid, demo, path, doc.get("commands") or []
