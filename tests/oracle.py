"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["visit_feed", "feed_blobs", "customer_segments", "insurer_map", "stored_visits"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, int):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def compare(spark_df, folder: str, sql: str) -> list[str]:
    """Differences between the Spark rows and the SQL rows (as multisets)."""
    names, expected = duck_rows(folder, sql)
    got_names = spark_df.columns
    problems = []
    if [n.lower() for n in names] != [n.lower() for n in got_names]:
        problems.append(f"columns differ: spark {got_names} sql {names}")
        return problems
    got = normalized([tuple(r) for r in spark_df.collect()])
    exp = normalized(expected)
    if got != exp:
        problems.append(f"rows differ: spark {len(got)} sql {len(exp)}")
        gs, es = set(got), set(exp)
        for r in list(gs - es)[:3]:
            problems.append(f"  only spark: {r}")
        for r in list(es - gs)[:3]:
            problems.append(f"  only sql:   {r}")
    return problems
