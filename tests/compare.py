"""Row comparison between Spark results and DuckDB results."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["raw_sessions", "raw_students", "raw_tutors", "book_sessions", "book_students", "book_tutors",
          "student_calendar"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(values):
    out = [tuple(norm(v) for v in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df):
    return rows(tuple(r) for r in df.collect())


def duck_rows(con, sql, columns):
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return rows(res)


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return {"only_spark": sorted(sa - sb, key=str)[:limit], "only_sql": sorted(sb - sa, key=str)[:limit],
            "counts": (len(a), len(b))}
