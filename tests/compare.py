"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("raw_payments", "batch_manifest", "fx_rates", "rule_thresholds")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None))
    return ("o", v)


def _key(row):
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "n":
            out.append(("n", None if math.isnan(n[1]) else round(n[1], 6)))
        else:
            out.append((n[0], None if v is None else str(n[1])))
    return tuple(out)


def _close(a, b) -> bool:
    for x, y in zip(a, b):
        nx, ny = _norm(x), _norm(y)
        if x is None or y is None:
            if not (x is None and y is None):
                return False
            continue
        if nx[0] == "n" and ny[0] == "n":
            if not math.isclose(nx[1], ny[1], rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif nx[1] != ny[1]:
            return False
    return True


def compare(spark_df, con, sql: str, ordered: bool = False) -> str | None:
    """None when equal; otherwise a short description of the first difference."""
    spark_rows = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(sql)
    duck_rows = rel.fetchall()
    s_cols, d_cols = list(spark_df.columns), list(rel.columns)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    if len(spark_rows) != len(duck_rows):
        return f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}"
    if not ordered:
        spark_rows = sorted(spark_rows, key=lambda r: repr(_key(r)))
        duck_rows = sorted(duck_rows, key=lambda r: repr(_key(r)))
    for a, b in zip(spark_rows, duck_rows):
        if not _close(a, b):
            return f"row differs:\n  spark  {a}\n  duckdb {b}"
    return None
