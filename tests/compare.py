"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("request_history", "api_pages", "ingest_runs", "quality_rules", "code_lookups")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_tuple") and not isinstance(v, float):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def _same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff_rows(spark_cols, spark_rows, duck_cols, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when equal), columns matched by name."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        common = [c for c in spark_cols if c in duck_cols]
    else:
        common = list(spark_cols)
    si = [spark_cols.index(c) for c in common]
    di = [duck_cols.index(c) for c in common]
    a = sorted((tuple(_norm(r[i]) for i in si) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(r[i]) for i in di) for r in duck_rows), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    bad = 0
    for ra, rb in zip(a, b):
        if not all(_same(x, y) for x, y in zip(ra, rb)):
            cols = [c for c, x, y in zip(common, ra, rb) if not _same(x, y)]
            problems.append(f"{cols}: {[x for c, x, y in zip(common, ra, rb) if c in cols]} vs "
                            f"{[y for c, x, y in zip(common, ra, rb) if c in cols]}")
            bad += 1
            if bad >= limit:
                break
    return problems
