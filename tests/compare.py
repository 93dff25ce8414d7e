"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

LANDED_TABLES = [
    "price_bars",
    "company_profiles",
    "statement_lines",
    "watchlist",
    "indicator_pages",
    "economies",
    "series_codes",
]


def duckdb_rows(landing: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{landing}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-7, abs_tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def mismatches(spark_df, landing: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal as multisets)."""
    cols, expected = duckdb_rows(landing, sql)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: spark {got_cols} sql {cols}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(expected):
        problems.append(f"row count: spark {len(got)} sql {len(expected)}")
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        if not all(_close(a, b) for a, b in zip(g, e)):
            problems.append(f"spark {g}\n      sql {e}")
            if len(problems) >= limit:
                break
    return problems
